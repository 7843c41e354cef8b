"""Column-oriented JSON payloads unpacked into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpack_column_payloads(df: DataFrame, payload_col: str, columns: dict[str, str], keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Turn payloads ``{"a": [...], "b": [...]}`` into one row per array position.

    A payload fails when it is not valid JSON, lacks one of the arrays, or its arrays
    differ in length. Returns (rows, failures); failures keep the payload and an
    ``error`` text. Runs as built-in expressions (``from_json``, ``arrays_zip``,
    ``inline``), with no Python in the path."""
    schema = ", ".join(f"{name} array<{dtype}>" for name, dtype in columns.items()) + ", _corrupt string"
    parsed = df.withColumn("_p", F.from_json(F.col(payload_col), schema, {"columnNameOfCorruptRecord": "_corrupt"}))
    sizes = [F.size(F.col(f"_p.{c}")) for c in columns]
    missing = None
    for c in columns:
        m = F.col(f"_p.{c}").isNull()
        missing = m if missing is None else (missing | m)
    same = F.lit(True)
    for s in sizes[1:]:
        same = same & (s == sizes[0])
    error = (
        F.when(F.col("_p._corrupt").isNotNull() | F.col("_p").isNull(), F.lit("invalid JSON"))
        .when(missing, F.lit("missing array"))
        .when(~same, F.lit("arrays differ in length"))
    )
    checked = parsed.withColumn("error", error)
    rows = checked.where(F.col("error").isNull()).select(
        *keep, F.inline(F.arrays_zip(*[F.col(f"_p.{c}").alias(c) for c in columns]))
    )
    failures = checked.where(F.col("error").isNotNull()).select(*keep, payload_col, "error")
    return rows, failures


def store_unpacked(df: DataFrame, payload_col: str, columns: dict[str, str], keep: tuple[str, ...], path: str) -> tuple[DataFrame, DataFrame]:
    """Unpack payloads and store both outputs at a new ``path``: ``rows``, and ``failures`` with
    each payload as it came and its error. Returns them read back."""
    outputs = dict(zip(("rows", "failures"), unpack_column_payloads(df, payload_col, columns, keep), strict=True))
    for name, output in outputs.items():
        output.write.parquet(f"{path}/{name}")
    return tuple(df.sparkSession.read.schema(o.schema).parquet(f"{path}/{name}") for name, o in outputs.items())
