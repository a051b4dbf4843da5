-- uses: delivered_lines, feed_columns
SELECT
    arrived_at, feed, file_no, names, kinds,
    string_split(replace(regexp_replace(line_text, '^\x{FEFF}', ''), '"', ''), ',') AS header
FROM delivered_lines JOIN feed_columns USING (feed)
WHERE place = 1
