-- uses: least_orders
WITH sales AS (
    SELECT
        seller_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
        coalesce(sum(price + freight_value), 0) AS revenue,
        count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS missed_deadline_items,
        count(DISTINCT order_id) FILTER (order_delivered_customer_date IS NOT NULL) AS delivered_orders,
        count(DISTINCT order_id) FILTER (is_late_delivery) AS late_orders
    FROM raw_order_items LEFT JOIN least_orders USING (order_id)
    GROUP BY 1
), scores AS (
    SELECT seller_id, count(review_score) AS n_reviews, avg(review_score) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM raw_order_items) LEFT JOIN raw_order_reviews USING (order_id)
    GROUP BY 1
)
SELECT * FROM sales JOIN scores USING (seller_id)
