WITH h AS (
  SELECT file_path, list_transform(regexp_extract_all(',' || regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f: CASE WHEN regexp_matches(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '^".*"$') THEN trim(replace(substr(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 2, length(trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) - 2), '""', '"'), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) ELSE trim(f, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END) AS raw FROM landing_lines WHERE line_no = 1
),
e AS (
  SELECT file_path, CAST(generate_subscripts(raw, 1) AS INTEGER) AS position, unnest(raw) AS raw_name FROM h
)
SELECT file_path, position, raw_name, lower(raw_name) AS name,
       count(*) OVER (PARTITION BY file_path, lower(raw_name)) > 1 AS collision
FROM e
