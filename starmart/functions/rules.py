"""Business rules shared by all models and reports, defined as SQL strings so that catalog views can use them."""

# Calendar days from purchase to delivery; negative if the source data is wrong, null if undelivered.
DELIVERY_DAYS = (
    "BIGINT(datediff(order_delivered_customer_date, order_purchase_timestamp))"
)

# Delivered strictly after the estimate, comparing full timestamps. False if either is null.
IS_LATE_DELIVERY = (
    "coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)"
)

# A null score does not count as negative.
IS_NEGATIVE_REVIEW = "coalesce(review_score <= 2, false)"

# Null if either price or freight is null.
TOTAL_ITEM_VALUE = "price + freight_value"

# Falls back to the original name, so that untranslated categories still appear in reports.
ENGLISH_CATEGORY = "coalesce(product_category_name_english, product_category_name)"
