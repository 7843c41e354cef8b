"""Intermediate tables in the folder that all executors share.

A staged table cuts the plan: later steps read Parquet files instead of recomputing, and
keep working when the executor that wrote a part is gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder (zstd Parquet) and return it read back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, parts: int, number: int) -> Column:
    """True for rows whose CRC-32 of the key, as text, leaves ``number`` modulo ``parts``.
    Rows without a key belong to no fold."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == number, F.lit(False))
