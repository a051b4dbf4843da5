-- uses: delivered_lines, delivered_files
-- Every record with its fields, the texts v of its feed's columns, and the reason if it is malformed.
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (feed != 'order_reviews' OR regexp_matches(line_text, '^[0-9a-f]{32},'))
            OVER (PARTITION BY arrived_at, feed, file_no ORDER BY line_no) AS record_no
    FROM delivered_lines
    WHERE place > 1
), joined AS (
    SELECT
        arrived_at, feed, file_no, min(line_no) AS line_no,
        rtrim(string_agg(line_text, chr(10) ORDER BY line_no), chr(10)) AS record_text
    FROM numbered
    GROUP BY arrived_at, feed, file_no, record_no
), split AS (
    SELECT
        *,
        [
            nullif(CASE WHEN f[2] = '"' THEN replace(f[3:-2], '""', '"') ELSE f[2:] END, '')
            FOR f IN regexp_extract_all(',' || record_text, ',("([^"]|"")*"|[^",]*)')
        ] AS fields
    FROM joined JOIN delivered_files USING (arrived_at, feed, file_no)
    WHERE record_text != ''
), bound AS (
    SELECT
        *,
        CASE
            WHEN feed = 'product_category_translation' THEN [fields[1], fields[2]]
            ELSE [fields[list_position(header, wanted)] FOR wanted IN names]
        END AS v
    FROM split
)
SELECT
    *,
    CASE
        WHEN NOT regexp_full_match(',' || record_text, '(,("([^"]|"")*"|[^",]*))+') THEN 'quote'
        WHEN len(fields) != len(header) THEN 'fields'
        WHEN list_contains([
            CASE kinds[i]
                WHEN 'i' THEN regexp_full_match(v[i], '-?[0-9]{1,18}')
                WHEN 'r' THEN regexp_full_match(v[i], '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                WHEN 'm' THEN v[i] = coalesce(strftime(try_cast(v[i] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '')
            END
            FOR i IN generate_series(1, len(names))
        ], false) THEN 'type'
    END AS reason
FROM bound
