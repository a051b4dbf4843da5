SELECT
    * REPLACE (regexp_replace(line_text, '\r$', '') AS line_text),
    row_number() OVER (PARTITION BY arrived_at, feed, file_no ORDER BY line_no) AS place
FROM landing_lines
