WITH document AS (
    SELECT CASE WHEN json_valid(body) THEN body::JSON END AS body
    FROM coordinate_files
    WHERE file_name = 'airport_coords.json'
)
SELECT member.key AS airport_code,
       try_cast(member.value ->> 'lat' AS DOUBLE) AS lat,
       try_cast(member.value ->> 'lon' AS DOUBLE) AS lon
FROM document, json_each(document.body) AS member
WHERE json_type(document.body) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY member.key ORDER BY member.id DESC) = 1
