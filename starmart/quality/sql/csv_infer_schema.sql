-- uses: delivered_files, delivered_records
WITH header_names AS (
    SELECT arrived_at, feed, file_no, generate_subscripts(header, 1) AS column_position, unnest(header) AS column_name
    FROM delivered_files
), cells AS (
    SELECT arrived_at, feed, file_no, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS cell
    FROM delivered_records
    WHERE coalesce(reason, 'type') = 'type'
)
SELECT
    arrived_at, feed, file_no, column_position, column_name,
    CASE
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(cell = coalesce(strftime(try_cast(cell AS DATE), '%Y-%m-%d'), '')) THEN 'date'
        WHEN bool_and(cell = coalesce(strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count
FROM header_names LEFT JOIN cells USING (arrived_at, feed, file_no, column_position)
GROUP BY 1, 2, 3, 4, 5
