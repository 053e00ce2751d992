-- uses: airport_codes
SELECT lookup_id, (row_number() OVER (PARTITION BY lookup_id ORDER BY position))::INT AS rank,
       airport_code
FROM dashboard_lookups JOIN airport_codes ON starts_with(airport_code, upper(term))
WHERE kind = 'code_prefix' AND term <> ''
QUALIFY rank <= 8
