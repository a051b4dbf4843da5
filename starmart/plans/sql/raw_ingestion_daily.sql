-- uses: feed_loads, feed_columns
WITH outcomes AS (
    SELECT
        arrived_at, feed, good_records, bad_records,
        CASE
            WHEN NOT has_orders THEN 'skipped' WHEN loadable IS NULL THEN 'missing'
            WHEN loadable THEN 'loaded' ELSE 'failed'
        END AS status
    FROM (
        SELECT arrived_at, bool_or(feed = 'orders') AS has_orders, unnest((SELECT list(feed) FROM feed_columns)) AS feed
        FROM feed_loads
        GROUP BY arrived_at
    )
    LEFT JOIN feed_loads USING (arrived_at, feed)
)
SELECT
    o.arrived_at, o.feed, o.status,
    CASE WHEN o.status != 'skipped' THEN o.good_records END AS good_records,
    CASE WHEN o.status != 'skipped' THEN o.bad_records END AS bad_records,
    coalesce(t.good_records, 0) AS table_rows,
    CASE WHEN t.good_records > 0 THEN t.arrived_at END AS table_loaded_at,
    bool_and(o.status = 'loaded') OVER (PARTITION BY o.arrived_at) AS delivery_complete
FROM outcomes o
ASOF LEFT JOIN (SELECT * FROM outcomes WHERE status = 'loaded') t ON o.feed = t.feed AND o.arrived_at >= t.arrived_at
