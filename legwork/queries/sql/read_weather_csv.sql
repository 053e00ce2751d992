WITH files AS (
    SELECT file_name,
           list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: l <> '' AND l[1] <> '#')
               AS lines
    FROM weather_files
), records AS (
    SELECT file_name,
           string_split(lines[1], ',') AS names,
           string_split(unnest(lines[2:]), ',') AS fields
    FROM files
)
SELECT file_name,
       nullif(fields[list_position(names, 'station')], '') AS station,
       nullif(fields[list_position(names, 'valid')], '') AS valid,
       nullif(fields[list_position(names, 'tmpf')], '') AS tmpf,
       nullif(fields[list_position(names, 'dwpf')], '') AS dwpf,
       nullif(fields[list_position(names, 'relh')], '') AS relh,
       nullif(fields[list_position(names, 'drct')], '') AS drct,
       nullif(fields[list_position(names, 'sknt')], '') AS sknt,
       nullif(fields[list_position(names, 'p01i')], '') AS p01i,
       nullif(fields[list_position(names, 'vsby')], '') AS vsby,
       nullif(fields[list_position(names, 'wxcodes')], '') AS wxcodes
FROM records
