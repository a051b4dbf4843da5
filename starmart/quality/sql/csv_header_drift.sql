-- uses: delivered_files
SELECT
    arrived_at, feed, file_no,
    list_aggregate(list_sort([n FOR n IN names IF n NOT IN header]), 'string_agg', ',') AS missing_columns,
    list_aggregate(list_sort([n FOR n IN list_distinct(header) IF n NOT IN names]), 'string_agg', ',') AS extra_columns,
    places != list_sort(places) AS reordered,
    len(places) < len(names) AS breaks_staging
FROM (SELECT *, [list_position(header, n) FOR n IN names IF n IN header] AS places FROM delivered_files)
WHERE feed != 'product_category_translation'
