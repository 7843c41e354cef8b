"""Load a business table from a folder of Parquet tables with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import use_utc
from tidewater.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the declared schema of ``name``.

    Column pruning and filter pushdown still reach the Parquet scan; the declared schema
    only fixes names and types.
    """
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
