-- uses: least_orders
SELECT
    CASE
        WHEN o.order_id IS NULL THEN 'no_order'
        WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
        WHEN NOT is_late_delivery THEN 'on_time'
        WHEN order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE >= 8 THEN 'late_8_plus'
        WHEN order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE >= 4 THEN 'late_4_7'
        ELSE 'late_0_3'
    END AS delay_band,
    count(*) AS n_reviews, avg(review_score) AS avg_score, count(*) FILTER (review_score <= 2) AS negative_reviews,
    count(nullif(review_comment_message, '')) AS commented_reviews
FROM raw_order_reviews LEFT JOIN least_orders o USING (order_id)
GROUP BY 1
