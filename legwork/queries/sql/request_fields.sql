WITH sent AS (
    SELECT DISTINCT * FROM score_requests
), fields AS (
    SELECT request_id, endpoint, to_json(sent) AS body,
           unnest(json_keys(body)) AS field, generate_subscripts(json_keys(body), 1) AS position
    FROM sent
)
SELECT request_id, field, position,
       nullif(regexp_replace(body ->> field, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), '') AS text,
       CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS number
FROM fields
WHERE field NOT IN ('request_id', 'received_at', 'endpoint')
  AND (field <> 'depdelay' OR endpoint = 'post')
