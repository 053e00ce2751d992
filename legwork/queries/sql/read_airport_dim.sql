SELECT iata_code,
       nullif(name, '') AS airport_name,
       list_filter(
           [try_cast(regexp_extract(
               COLUMNS('^(latitude|longitude)_deg$'),
               '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1) AS DOUBLE)],
           lambda x: isfinite(x))[1] AS "\0"
FROM airport_directory
WHERE iata_code <> ''
QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY ident) = 1
