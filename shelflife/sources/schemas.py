"""Declared schemas of the six raw tables. Every column is nullable."""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

MONEY = DecimalType(12, 2)
RATE = DecimalType(5, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEDICINE = _schema(
    ("medicine_id", LongType()), ("name", StringType()), ("composition", StringType()),
    ("category", StringType()), ("gst_percentage", RATE), ("pack_size", IntegerType()),
    ("mrp", MONEY))

SUPPLIER_DIM = _schema(
    ("supplier_id", LongType()), ("supplier_name", StringType()), ("city", StringType()),
    ("promised_days", IntegerType()))

PURCHASE_STOCK = _schema(
    ("purchase_id", LongType()), ("supplier_id", LongType()), ("medicine_id", LongType()),
    ("batch_no", StringType()), ("ordered_date", DateType()), ("purchase_date", DateType()),
    ("expiry_date", DateType()), ("purchase_quantity", IntegerType()),
    ("purchase_price", MONEY), ("returned_quantity", IntegerType()))

PHARMACY_SALE = _schema(
    ("sale_id", LongType()), ("sale_datetime", TimestampNTZType()),
    ("customer_type", StringType()), ("payment_mode", StringType()),
    ("customer_id", LongType()))

PHARMACY_SALE_ITEM = _schema(
    ("sale_item_id", LongType()), ("sale_id", LongType()), ("medicine_id", LongType()),
    ("batch_no", StringType()), ("sold_quantity", IntegerType()), ("selling_price", MONEY),
    ("discount_amount", MONEY), ("is_returned", BooleanType()),
    ("loaded_at", TimestampNTZType()))

STOCK_MOVE = _schema(
    ("move_id", LongType()), ("medicine_id", LongType()), ("batch_no", StringType()),
    ("kind", StringType()), ("quantity", IntegerType()), ("moved_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()))

SCHEMAS = {
    "medicine": MEDICINE,
    "supplier_dim": SUPPLIER_DIM,
    "purchase_stock": PURCHASE_STOCK,
    "pharmacy_sale": PHARMACY_SALE,
    "pharmacy_sale_item": PHARMACY_SALE_ITEM,
    "stock_move": STOCK_MOVE,
}
