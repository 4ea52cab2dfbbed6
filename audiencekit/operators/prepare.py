"""Cleaning, encoding and assembly of model inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from audiencekit.functions.columns import numeric_columns


def conform_types(df: DataFrame, type_map: Mapping[str, str]) -> DataFrame:
    """Cast the mapped columns, keep the others; names absent from the input are ignored.

    A value that does not fit its new type raises an error (never wraps or
    silently becomes null), whatever the session's ANSI setting.
    """
    cols = []
    for name in df.columns:
        if name not in type_map:
            cols.append(F.col(name))
            continue
        src = F.col(name)
        cast = src.try_cast(type_map[name])
        checked = F.when(src.isNotNull() & cast.isNull(),
                         F.raise_error(F.concat(F.lit(f"value of {name} does not fit {type_map[name]}: "),
                                                src.cast("string"))).cast(type_map[name])
                         ).otherwise(cast)
        cols.append(checked.alias(name))
    return df.select(*cols)


def drop_negative_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which any numeric column is negative, null or NaN (zero is kept)."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        if not isinstance(types[c], NumericType):
            continue
        v = F.col(c)
        cond = cond & v.isNotNull() & (v >= 0)
        if isinstance(types[c], (DoubleType, FloatType)):
            cond = cond & ~F.isnan(v)
    return df.where(cond)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (nulls equal nulls).

    Copies are combined map-side before the shuffle, so a row repeated very
    many times does not make one task large.
    """
    return df.dropDuplicates()


def region_ranking(matrix: DataFrame, *, top_n: int = 100, coverage: float = 1.0) -> DataFrame:
    """Regions ranked by customer count: region, region_count, region_perc, total_perc, code.

    The ``top_n`` largest regions (ties by name) are kept, then cut where the
    running share has already reached ``coverage``.  At most ``top_n`` rows
    reach the driver; they become the model's region codes.
    """
    spark = matrix.sparkSession
    top = (matrix.groupBy("region").agg(F.count(F.lit(1)).alias("region_count"))
                 .orderBy(F.desc("region_count"), F.asc_nulls_last("region"))
                 .limit(top_n).collect())
    total = sum(r["region_count"] for r in top)
    rows, running = [], 0.0
    for code, r in enumerate(top):
        if running >= coverage:
            break
        perc = r["region_count"] / total
        running += perc
        rows.append((r["region"], int(r["region_count"]), perc, running, code))
    return _region_frame(spark, rows)


def _region_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        rows, "region string, region_count bigint, region_perc double, total_perc double, code int")


def region_codes(ranking: DataFrame) -> dict[str, int]:
    """The code dictionary (bounded by ``top_n``)."""
    return {r["region"]: int(r["code"]) for r in ranking.select("region", "code").collect()}


def encode_region(df: DataFrame, codes: Mapping[str, int], *, column: str = "region",
                  output: str = "region_code") -> DataFrame:
    """Replace region names by their codes; unseen names get ``len(codes)``.

    The dictionary is small and fixed at training, so it travels inside the
    plan as a literal map.
    """
    unseen = F.lit(len(codes)).cast("int")
    if codes:
        mapping = F.create_map(*[x for k, v in codes.items() if k is not None
                                 for x in (F.lit(k), F.lit(int(v)))])
        code = F.coalesce(F.try_element_at(mapping, F.col(column)).cast("int"), unseen)
    else:
        code = unseen
    return df.withColumn(output, code)


def training_set(labels: DataFrame, matrix: DataFrame, *, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Customers with both a label and a feature row."""
    return labels.join(matrix, on=list(keys), how="inner")
