"""Fixed column lists and schemas of the raw sale record.

A sale shard is a CSV file whose header names 50 columns: ``id`` and then 49
text columns. The raw table adds the shard number ``file_num`` in front.
"""

from pyspark.sql import types as T

# The 49 text columns of a sale record, in CSV order (after ``id``).
RAW_TEXT_COLUMNS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name", "product_category",
    "product_price", "product_quantity", "sale_date", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "sale_total_price", "store_name", "store_location",
    "store_city", "store_state", "store_country", "store_phone", "store_email", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "supplier_name", "supplier_contact", "supplier_email",
    "supplier_phone", "supplier_address", "supplier_city", "supplier_country",
]

# The 50 CSV columns and the expected header line of every shard.
CSV_COLUMNS = ["id"] + RAW_TEXT_COLUMNS
CSV_HEADER = ",".join(CSV_COLUMNS)

# The 51 columns of the raw table.
RAW_COLUMNS = ["file_num"] + CSV_COLUMNS

CSV_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

RAW_SCHEMA = T.StructType([T.StructField("file_num", T.IntegerType())] + CSV_SCHEMA.fields)

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Warehouse tables and their primary key (always the first column).
WAREHOUSE_TABLES = [
    "dim_location", "dim_customer", "dim_pet", "dim_seller",
    "dim_supplier", "dim_store", "dim_product", "fact_sales",
]
PRIMARY_KEYS = {
    "dim_location": "location_id",
    "dim_customer": "customer_id",
    "dim_pet": "pet_id",
    "dim_seller": "seller_id",
    "dim_supplier": "supplier_id",
    "dim_store": "store_id",
    "dim_product": "product_id",
    "fact_sales": "sale_id",
}

# Declared references: (child table, column, parent table).
FOREIGN_KEYS = [
    ("dim_customer", "location_id", "dim_location"),
    ("dim_seller", "location_id", "dim_location"),
    ("dim_supplier", "location_id", "dim_location"),
    ("dim_store", "location_id", "dim_location"),
    ("dim_pet", "customer_id", "dim_customer"),
    ("dim_product", "supplier_id", "dim_supplier"),
    ("fact_sales", "customer_id", "dim_customer"),
    ("fact_sales", "seller_id", "dim_seller"),
    ("fact_sales", "product_id", "dim_product"),
    ("fact_sales", "store_id", "dim_store"),
]

# Declared natural keys: (table, columns).
NATURAL_KEYS = [
    ("dim_supplier", ["supplier_name"]),
    ("dim_store", ["store_name"]),
    ("dim_location", ["country", "city", "state", "postal_code", "address"]),
]

MART_NAMES = [
    "report_product", "report_customer", "report_time",
    "report_store", "report_supplier", "report_quality",
]
