-- uses: delivered_records, feed_loads
WITH loads AS (
    SELECT *, lag(arrived_at) OVER w AS previous_arrived_at, lag(good_records, 1, 0) OVER w AS previous_records
    FROM feed_loads
    WHERE loadable
    WINDOW w AS (PARTITION BY feed ORDER BY arrived_at)
), bags AS (
    SELECT
        feed, arrived_at, count(*) AS n,
        [
            CASE kinds[i] WHEN 'i' THEN v[i]::BIGINT::VARCHAR WHEN 'r' THEN (v[i]::DOUBLE + 0)::VARCHAR ELSE v[i] END
            FOR i IN generate_series(1, len(v))
        ] AS typed
    FROM delivered_records
    WHERE reason IS NULL
    GROUP BY ALL
), kept AS (
    SELECT l.feed, l.arrived_at, sum(least(a.n, b.n))::BIGINT AS n
    FROM loads l
    JOIN bags a ON a.feed = l.feed AND a.arrived_at = l.previous_arrived_at
    JOIN bags b ON b.feed = l.feed AND b.arrived_at = l.arrived_at AND a.typed IS NOT DISTINCT FROM b.typed
    GROUP BY ALL
)
SELECT
    feed, arrived_at, previous_arrived_at, coalesce(n, 0) AS rows_kept,
    good_records - rows_kept AS rows_added, previous_records - rows_kept AS rows_removed
FROM loads LEFT JOIN kept USING (feed, arrived_at)
