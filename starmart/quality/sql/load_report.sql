-- uses: delivered_files, delivered_records
SELECT
    arrived_at, feed, file_no, count(line_no) - count(reason) AS good_records, count(reason) AS bad_records,
    CASE WHEN count(reason) = 0 THEN 'ok' WHEN count(reason) <= 200 THEN 'warning' ELSE 'failed' END AS status,
    array_to_string((list(line_no || ':' || reason ORDER BY line_no) FILTER (reason IS NOT NULL))[:3], ',')
        AS first_errors
FROM delivered_files LEFT JOIN delivered_records USING (arrived_at, feed, file_no)
GROUP BY 1, 2, 3
