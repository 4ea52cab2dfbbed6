"""The retail input model and how to read it.

| table | one row per |
| --- | --- |
| receipt_lines | receipt line: customer, receipt, store, ts, operation type, product, amount |
| receipts | receipt header with the receipt total |
| stores | store with region and format |
| products | product with its category path, brand hierarchy and price tier |
| customers | loyalty customer with external id, gender, birth and registration dates |
| segments | (external id, format) cluster assignment |
| eligible_customers | customer allowed into labelling; ids may repeat |
| audience | customer to score; ids may repeat |
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from audiencekit.functions.columns import ts_literal

MONEY = DecimalType(18, 2)

RECEIPT_LINE_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("receipt_id", BinaryType()),
    StructField("store_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("operation_type", IntegerType()),
    StructField("product_id", LongType()),
    StructField("amount", MONEY),
    StructField("loaded_at", TimestampType()),
])

RECEIPT_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("receipt_id", BinaryType()),
    StructField("store_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("amount", MONEY),
    StructField("operation_type", IntegerType()),
    StructField("loaded_at", TimestampType()),
])

SCHEMAS: dict[str, StructType] = {
    "receipt_lines": RECEIPT_LINE_SCHEMA,
    "receipts": RECEIPT_SCHEMA,
    "stores": StructType([
        StructField("store_id", IntegerType()),
        StructField("region", StringType()),
        StructField("store_format", StringType()),
        StructField("opened_on", DateType()),
        StructField("closed_on", DateType()),
    ]),
    "products": StructType([
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category_l0", StringType()),
        StructField("category_l1", StringType()),
        StructField("category_l2", StringType()),
        StructField("manufacturer", StringType()),
        StructField("brand", StringType()),
        StructField("sub_brand", StringType()),
        StructField("price_tier", IntegerType()),
    ]),
    "customers": StructType([
        StructField("customer_id", LongType()),
        StructField("external_id", StringType()),
        StructField("gender_code", LongType()),
        StructField("birth_date", DateType()),
        StructField("registration_date", DateType()),
    ]),
    "segments": StructType([
        StructField("external_id", StringType()),
        StructField("store_format", StringType()),
        StructField("cluster", IntegerType()),
    ]),
    "eligible_customers": StructType([StructField("customer_id", LongType())]),
    "audience": StructType([StructField("customer_id", LongType())]),
}

# the receipt-line columns every operator relies on, in output order
LINE_COLUMNS: tuple[tuple[str, DataType], ...] = tuple(
    (f.name, f.dataType) for f in RECEIPT_LINE_SCHEMA.fields if f.name != "loaded_at")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the input model, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class RetailTables:
    """Lazily opened input tables under one folder."""

    spark: SparkSession
    root: str

    def _get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def receipt_lines(self) -> DataFrame:
        return self._get("receipt_lines")

    @cached_property
    def receipts(self) -> DataFrame:
        return self._get("receipts")

    @cached_property
    def stores(self) -> DataFrame:
        return self._get("stores")

    @cached_property
    def products(self) -> DataFrame:
        return self._get("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @cached_property
    def segments(self) -> DataFrame:
        return self._get("segments")

    @cached_property
    def eligible_customers(self) -> DataFrame:
        return self._get("eligible_customers")

    @cached_property
    def audience(self) -> DataFrame:
        return self._get("audience")


    def before(self, day: dt.date) -> RetailTables:
        """The same tables without sales from ``day`` on, as they could have been seen then."""
        out = RetailTables(self.spark, self.root)
        for name in ("receipt_lines", "receipts"):
            setattr(out, name, getattr(self, name).where(F.col("ts") < ts_literal(day)))
        return out


def load_tables(spark: SparkSession, root: str) -> RetailTables:
    return RetailTables(spark, root)


#: Tables that training data and models are made from.
TRAINING_TABLES = ("receipt_lines", "receipts", "stores", "products", "customers", "segments", "eligible_customers")


def table_identity(spark: SparkSession, root: str, names: Sequence[str] = TRAINING_TABLES) -> str:
    """Changes when any file of the tables is added, removed or replaced; the files aren't read."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()
    return f"{found[0]}:{found[1]}"


def _looks_like_query(source: str) -> bool:
    head = source.lstrip().split(None, 1)[0].upper() if source.strip() else ""
    return head in ("SELECT", "WITH", "FROM", "VALUES", "TABLE")


def _is_table_name(spark: SparkSession, source: str) -> bool:
    if "/" in source or ":" in source:
        return False
    try:
        return spark.catalog.tableExists(source)
    except Exception:
        return False


def read_source(spark: SparkSession, source: str, *,
                rename: Mapping[str, str] | None = None,
                columns: tuple[tuple[str, DataType], ...] = LINE_COLUMNS,
                file_format: str = "parquet") -> DataFrame:
    """Read a catalog table, a file path or a SQL query and conform it.

    ``rename`` maps source column names to library names.  The result has
    exactly ``columns`` (names and types, in that order); other columns are
    dropped, rows are neither filtered nor deduplicated.  A library column
    that the source lacks is an error naming it.
    """
    if _looks_like_query(source):
        df = spark.sql(source)
    elif _is_table_name(spark, source):
        df = spark.table(source)
    else:
        df = spark.read.format(file_format).load(source)
    rename = dict(rename or {})
    present = set(df.columns)
    for src in rename:
        if src not in present:
            raise ValueError(f"source column {src!r} named in the rename map is missing")
    renamed = {rename.get(c, c): c for c in df.columns}
    missing = [name for name, _ in columns if name not in renamed]
    if missing:
        raise ValueError(f"source lacks column(s): {', '.join(missing)}")
    return df.select(*[F.col(renamed[name]).cast(dtype).alias(name) for name, dtype in columns])
