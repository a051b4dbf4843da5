SELECT * EXCLUDE (_loaded_at), price + freight_value AS total_item_value FROM raw_order_items
