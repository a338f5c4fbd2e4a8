"""Declared schemas of every warehouse table.

Raw tables are read with these schemas (never inferred), and every table a job
writes is conformed to its schema first, so column order and types are fixed.
Money is ``decimal(18,2)``; times carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The column types the warehouse uses, by their SQL names.
_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(18,2)": DecimalType(18, 2),
    "decimal(5,2)": DecimalType(5, 2),
    "decimal(8,4)": DecimalType(8, 4),
    "decimal(10,2)": DecimalType(10, 2),
    "array<string>": ArrayType(StringType()),
}


def _schema(columns: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` with the types listed in ``_TYPES``."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SHOP_ORDERS = _schema(
    "order_id string, customer_id string, order_date timestamp_ntz, order_status string, "
    "payment_method string, total_amount decimal(18,2), currency string, store_id string, "
    "channel string, source_system string, ingested_at timestamp_ntz"
)
ORDER_LINES = _schema(
    "sale_id string, order_id string, product_id string, product_name string, category string, "
    "quantity int, unit_price decimal(18,2), discount_pct decimal(5,2), net_amount decimal(18,2), "
    "sale_date timestamp_ntz, store_id string, region string, ingested_at timestamp_ntz"
)
PURCHASE_ORDERS = _schema(
    "purchase_id string, supplier_id string, supplier_name string, product_id string, "
    "product_name string, quantity int, unit_cost decimal(18,2), total_cost decimal(18,2), "
    "purchase_date timestamp_ntz, expected_delivery timestamp_ntz, actual_delivery timestamp_ntz, "
    "purchase_status string, store_id string, ingested_at timestamp_ntz"
)
DQ_RULES = _schema(
    "rule_id int, table_name string, check_name string, check_type string, column_name string, "
    "rule_kind string, bound decimal(18,2), bound_inclusive boolean, allowed_values array<string>, "
    "parent_table string, parent_column string"
)

# Each raw table's identifier column, which a load refuses to leave NULL.
RAW_TABLES = {
    "shop_orders": (SHOP_ORDERS, "order_id"),
    "order_lines": (ORDER_LINES, "sale_id"),
    "purchase_orders": (PURCHASE_ORDERS, "purchase_id"),
}

QUALITY_LOG = _schema(
    "log_id bigint, run_id string, table_name string, check_name string, check_type string, "
    "total_records bigint, failed_records bigint, pass_rate decimal(8,4), status string, "
    "logged_at timestamp_ntz"
)

DIM_DATE = _schema(
    "date_key int, full_date date, year int, quarter int, month int, month_name string, "
    "week_of_year int, day_of_month int, day_of_week int, day_name string, is_weekend boolean"
)
DIM_CUSTOMER = _schema(
    "customer_key bigint, customer_id string, customer_name string, city string, country string, "
    "customer_segment string, first_order_date date, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current boolean"
)
DIM_PRODUCT = _schema(
    "product_key bigint, product_id string, product_name string, category string, "
    "subcategory string, brand string, list_price decimal(18,2), is_active boolean"
)
DIM_SUPPLIER = _schema(
    "supplier_key bigint, supplier_id string, supplier_name string, country string, "
    "payment_terms string, is_active boolean"
)
DIM_STORE = _schema(
    "store_key bigint, store_id string, store_name string, city string, region string, "
    "country string, store_type string"
)
FACT_ORDERS = _schema(
    "order_key bigint, order_id string, customer_key bigint, customer_id string, store_key bigint, "
    "store_id string, order_date_key int, order_status string, payment_method string, "
    "channel string, total_amount decimal(18,2), item_count int, loaded_at timestamp_ntz"
)
FACT_SALES = _schema(
    "sale_key bigint, sale_id string, order_key bigint, order_id string, product_key bigint, "
    "product_id string, store_key bigint, store_id string, sale_date_key int, quantity int, "
    "unit_price decimal(18,2), discount_pct decimal(5,2), net_amount decimal(18,2), "
    "loaded_at timestamp_ntz"
)
FACT_PURCHASES = _schema(
    "purchase_key bigint, purchase_id string, supplier_key bigint, supplier_id string, "
    "product_key bigint, product_id string, store_key bigint, store_id string, "
    "purchase_date_key int, quantity int, unit_cost decimal(18,2), total_cost decimal(18,2), "
    "purchase_status string, delivery_days int, loaded_at timestamp_ntz"
)

MV_DAILY_SALES_SUMMARY = _schema(
    "full_date date, total_orders bigint, total_quantity bigint, gross_revenue decimal(18,2), "
    "net_revenue decimal(18,2), avg_order_value decimal(18,2), refreshed_at timestamp_ntz"
)
MV_MONTHLY_REVENUE = _schema(
    "year int, month int, month_name string, category string, total_orders bigint, "
    "total_quantity bigint, net_revenue decimal(18,2), refreshed_at timestamp_ntz"
)
MV_CUSTOMER_LIFETIME_VALUE = _schema(
    "customer_key bigint, customer_id string, customer_name string, customer_segment string, "
    "total_orders bigint, total_spend decimal(18,2), avg_order_value decimal(18,2), "
    "first_purchase_date date, last_purchase_date date, ltv_tier string, refreshed_at timestamp_ntz"
)
MV_TOP_PRODUCTS = _schema(
    "product_key bigint, product_id string, product_name string, category string, "
    "total_quantity_sold bigint, total_revenue decimal(18,2), avg_unit_price decimal(18,2), "
    "order_count bigint, refreshed_at timestamp_ntz"
)
MV_STORE_PERFORMANCE = _schema(
    "store_key bigint, store_id string, store_name string, region string, total_orders bigint, "
    "total_revenue decimal(18,2), avg_order_value decimal(18,2), total_quantity bigint, "
    "refreshed_at timestamp_ntz"
)
MV_SUPPLIER_PERFORMANCE = _schema(
    "supplier_key bigint, supplier_id string, supplier_name string, total_purchases bigint, "
    "total_spend decimal(18,2), avg_delivery_days decimal(10,2), on_time_pct decimal(5,2), "
    "refreshed_at timestamp_ntz"
)
MV_SALES_VS_PURCHASES = _schema(
    "year int, month int, product_key bigint, product_id string, product_name string, "
    "category string, total_sold bigint, total_purchased bigint, revenue decimal(18,2), "
    "cost decimal(18,2), gross_margin decimal(18,2), margin_pct decimal(18,2), "
    "refreshed_at timestamp_ntz"
)

# Star-schema and mart tables in the order a refresh writes them.
STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_supplier": DIM_SUPPLIER,
    "dim_store": DIM_STORE,
    "fact_orders": FACT_ORDERS,
    "fact_sales": FACT_SALES,
    "fact_purchases": FACT_PURCHASES,
}
MART_TABLES = {
    "mv_daily_sales_summary": MV_DAILY_SALES_SUMMARY,
    "mv_monthly_revenue": MV_MONTHLY_REVENUE,
    "mv_customer_lifetime_value": MV_CUSTOMER_LIFETIME_VALUE,
    "mv_top_products": MV_TOP_PRODUCTS,
    "mv_store_performance": MV_STORE_PERFORMANCE,
    "mv_supplier_performance": MV_SUPPLIER_PERFORMANCE,
    "mv_sales_vs_purchases": MV_SALES_VS_PURCHASES,
}
