-- uses: request_fields
WITH faults AS (
    SELECT request_id, string_agg(field, ',' ORDER BY position) AS fields
    FROM request_fields
    WHERE CASE
        WHEN text IS NULL
            THEN field IN ('reporting_airline', 'origin', 'dest', 'month', 'dayofweek', 'dephour')
        WHEN field = 'reporting_airline' THEN false
        WHEN field IN ('origin', 'dest') THEN NOT regexp_full_match(text, '[A-Za-z]{3}')
        WHEN number IS NULL THEN true
        WHEN regexp_full_match(field, 'month|dayofweek|dephour|crsdeptime|flight_leg|(has|is)_.*')
            THEN try_cast(number AS INT) IS DISTINCT FROM number
    END
    GROUP BY request_id
), listed AS (
    SELECT DISTINCT request_id,
           concat_ws(',', CASE WHEN endpoint NOT IN ('pre', 'post') THEN 'endpoint' END, fields)
               AS errors
    FROM score_requests LEFT JOIN faults USING (request_id)
)
SELECT request_id, errors = '' AS is_valid, errors FROM listed
