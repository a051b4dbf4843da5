-- uses: load_report
SELECT
    arrived_at, feed, sum(good_records)::BIGINT AS good_records, sum(bad_records)::BIGINT AS bad_records,
    bool_and(status != 'failed') AS loadable
FROM load_report
GROUP BY ALL
