SELECT
    date_day, year(date_day) AS "year", month(date_day) AS "month", day(date_day) AS "day",
    quarter(date_day) AS "quarter", dayofweek(date_day) + 1 AS day_of_week,
    monthname(date_day) AS month_name, dayname(date_day) AS day_name, isodow(date_day) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS date_day
    FROM (SELECT order_purchase_timestamp::DATE AS bought FROM raw_orders)
)
