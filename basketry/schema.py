"""Declared schemas of the tables the library reads and produces."""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Columns that identify a line's content; two lines equal on all of them are repeats.
LINE_CONTENT = ["invoice_id", "item_id", "description", "quantity", "invoice_ts",
                "unit_price", "customer_id", "country"]

PRODUCTS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("introduced_at", T.TimestampNTZType()),
])

ITEM_VECTORS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("freq", T.LongType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

ITEM_FACTORS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

USER_FACTORS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("bias", T.DoubleType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

RECOMMENDATION_LISTS = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("made_at", T.TimestampNTZType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("raw", T.StringType()),
])

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "products": PRODUCTS,
    "item_vectors": ITEM_VECTORS,
    "item_factors": ITEM_FACTORS,
    "user_factors": USER_FACTORS,
    "recommendation_lists": RECOMMENDATION_LISTS,
    "sheet_rows": SHEET_ROWS,
}

RECOMMENDATIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

METRICS = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("num_users", T.LongType()),
])
