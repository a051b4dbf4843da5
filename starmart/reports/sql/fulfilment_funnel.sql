-- uses: least_orders
SELECT
    order_month, count(*) AS n_orders, count(approved) AS n_approved, count(approved - shipped) AS n_shipped,
    count(approved - shipped + delivered) AS n_delivered,
    avg(approved - bought) FILTER (approved >= bought) / 3.6e9 AS hours_to_approve,
    avg(shipped - approved) FILTER (shipped >= approved) / 3.6e9 AS hours_to_ship,
    avg(delivered - shipped) FILTER (delivered >= shipped) / 3.6e9 AS hours_to_deliver
FROM (
    SELECT
        date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
        epoch_us(order_purchase_timestamp) AS bought, epoch_us(order_approved_at) AS approved,
        epoch_us(order_delivered_carrier_date) AS shipped, epoch_us(order_delivered_customer_date) AS delivered
    FROM least_orders
)
GROUP BY 1
