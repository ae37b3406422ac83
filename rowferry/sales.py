"""Schemas of the four sales tables, in foreign key dependency order (parents first)."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from rowferry.layouts import Field, Layout

_MODIFIED = Field("modified_date", TimestampNTZType())

CUSTOMERS = Layout(
    "Customers",
    (
        Field("customer_id", LongType()),
        Field("customer_name", StringType(), max_length=100),
        Field("email", StringType(), required=False, max_length=150),
        Field("city", StringType(), required=False, max_length=100),
        Field("state", StringType(), required=False, max_length=100),
        _MODIFIED,
    ),
)

PRODUCTS = Layout(
    "Products",
    (
        Field("product_id", LongType()),
        Field("product_name", StringType(), max_length=150),
        Field("category", StringType(), required=False, max_length=100),
        Field("price", DecimalType(12, 2), check="price >= 0"),
        _MODIFIED,
    ),
)

ORDERS = Layout(
    "Orders",
    (
        Field("order_id", LongType()),
        Field("customer_id", LongType(), parent="Customers"),
        Field("order_date", TimestampNTZType()),
        Field("status", StringType(), max_length=30),
        Field("total_amount", DecimalType(14, 2), check="total_amount >= 0"),
        _MODIFIED,
    ),
)

ORDER_ITEMS = Layout(
    "OrderItems",
    (
        Field("order_item_id", LongType()),
        Field("order_id", LongType(), parent="Orders"),
        Field("product_id", LongType(), parent="Products"),
        Field("quantity", IntegerType(), check="quantity > 0"),
        Field("unit_price", DecimalType(12, 2), check="unit_price >= 0"),
        _MODIFIED,
    ),
)

SALES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
