"""Column lists shared across layers."""

# The 53 feed fields of an order line, as landed (all text).
FEED_FIELDS = [
    "type", "days_for_shipping_real", "days_for_shipment_scheduled", "benefit_per_order",
    "sales_per_customer", "delivery_status", "late_delivery_risk", "category_id", "category_name",
    "customer_city", "customer_country", "customer_email", "customer_fname", "customer_id",
    "customer_lname", "customer_password", "customer_segment", "customer_state", "customer_street",
    "customer_zipcode", "department_id", "department_name", "latitude", "longitude", "market",
    "order_city", "order_country", "order_customer_id", "order_date", "order_id",
    "order_item_cardprod_id", "order_item_discount", "order_item_discount_rate", "order_item_id",
    "order_item_product_price", "order_item_profit_ratio", "order_item_quantity", "sales",
    "order_item_total", "order_profit_per_order", "order_region", "order_state", "order_status",
    "order_zipcode", "product_card_id", "product_category_id", "product_description",
    "product_image", "product_name", "product_price", "product_status", "shipping_date",
    "shipping_mode",
]

# Landing columns that precede the feed fields in the raw order-line table.
LANDING_FIELDS = ["id", "load_batch_id", "source_file", "ingestion_ts"]

RAW_FIELDS = LANDING_FIELDS + FEED_FIELDS

# Feed fields typed as integers (64-bit ids, 32-bit counts and flags).
LONG_FIELDS = [
    "order_id", "order_customer_id", "customer_id", "order_item_id", "order_item_cardprod_id",
    "product_card_id", "category_id", "product_category_id", "department_id",
]
INT_FIELDS = ["order_item_quantity", "days_for_shipping_real", "days_for_shipment_scheduled",
              "late_delivery_risk"]

# Feed fields typed as decimals, with their stored precision and scale.
DECIMAL_FIELDS = {
    "sales": (12, 2),
    "order_item_total": (12, 2),
    "sales_per_customer": (12, 2),
    "benefit_per_order": (12, 2),
    "order_profit_per_order": (12, 2),
    "order_item_discount": (10, 2),
    "order_item_discount_rate": (8, 4),
    "order_item_product_price": (10, 2),
    "order_item_profit_ratio": (8, 4),
    "product_price": (10, 2),
    "latitude": (10, 6),
    "longitude": (10, 6),
}

# Feed fields holding business times as text.
TIMESTAMP_FIELDS = ["order_date", "shipping_date"]

TYPED_FIELDS = LONG_FIELDS + INT_FIELDS + list(DECIMAL_FIELDS) + TIMESTAMP_FIELDS

# Names of the five staged tables.
STAGED_TABLES = ["stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_suppliers"]
