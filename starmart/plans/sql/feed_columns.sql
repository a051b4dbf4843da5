-- The columns of each feed in order, and their types: text, integer, real number or moment.
SELECT feed, string_split(names, ' ') AS names, string_split(kinds, '') AS kinds
FROM (VALUES
    ('orders', 'order_id customer_id order_status order_purchase_timestamp order_approved_at '
        || 'order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date', 'tttmmmmm'),
    ('customers', 'customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state', 'ttitt'),
    ('order_items', 'order_id order_item_id product_id seller_id shipping_limit_date price freight_value', 'tittmrr'),
    ('products', 'product_id product_category_name product_name_lenght product_description_lenght product_photos_qty '
        || 'product_weight_g product_length_cm product_height_cm product_width_cm', 'ttiiiriii'),
    ('sellers', 'seller_id seller_zip_code_prefix seller_city seller_state', 'titt'),
    ('order_payments', 'order_id payment_sequential payment_type payment_installments payment_value', 'titir'),
    ('order_reviews', 'review_id order_id review_score review_comment_title review_comment_message '
        || 'review_creation_date review_answer_timestamp', 'ttittmm'),
    ('geolocation', 'geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city '
        || 'geolocation_state', 'irrtt'),
    ('product_category_translation', 'string_field_0 string_field_1', 'tt')
) AS feeds (feed, names, kinds)
