"""Publishing scores: the output is replaced as a whole, never mixed.

Each publication is written as a new version of a versioned dataset; the
switch to it is the commit (and, for a catalog table, one ``ALTER TABLE ...
SET LOCATION``), so readers see the old or the new table, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from audiencekit.sources.versioned import VersionedStore

PUBLISHED_COLUMNS = ("customer_id", "score", "calibrated_score", "cat_name", "brand_name")


def publish_scores(scores: DataFrame, store: VersionedStore, name: str = "published_scores", *,
                   version: str | None = None, table: str | None = None) -> DataFrame:
    """Replace the published scores with ``scores`` projected to the output columns."""
    out = scores.select(*PUBLISHED_COLUMNS)
    version = store.save(name, out, version)
    path = store.path(name, version)
    spark = scores.sparkSession
    if table:
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        return spark.table(table)
    return store.load(name, version)
