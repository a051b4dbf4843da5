-- uses: delivered_records
SELECT
    * EXCLUDE (p, q, m),
    coalesce(
        (p = 0 AND q > 0)
        OR (
            abs(p - q) >= 0.1 * greatest(p, q)
            AND (p - q) ^ 2 * n_records * m * (n_records + m)
                > 9 * (p * n_records + q * m) * ((1 - p) * n_records + (1 - q) * m)
        ),
        false
    ) AS drifted
FROM (
    SELECT
        *, lag(null_share) OVER w AS previous_null_share, lag(n_records) OVER w AS m,
        1 - null_share AS p, 1 - previous_null_share AS q
    FROM (
        SELECT feed, column_name, arrived_at, count(*) AS n_records, (count(*) - count(text)) / count(*) AS null_share
        FROM (
            SELECT feed, arrived_at, unnest(names) AS column_name, unnest(v) AS text
            FROM delivered_records
            WHERE reason IS NULL
        )
        GROUP BY ALL
    )
    WINDOW w AS (PARTITION BY feed, column_name ORDER BY arrived_at)
)
