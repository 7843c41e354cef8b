"""User-written aggregates in three steps, with partial results before the shuffle."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The steps run in Python workers; ship them by value so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class MergingAggregate:
    """``start`` turns rows into partial results, one per row (columns ``partial``, in DDL).
    ``merge`` joins the partial results of each group of a pandas group-by into one; any order and
    any nesting must give the same. ``finish`` turns them into values of the type ``result``."""

    partial: str
    result: str
    start: Callable[[pd.DataFrame], pd.DataFrame]
    merge: Callable[[pd.api.typing.DataFrameGroupBy], pd.DataFrame]
    finish: Callable[[pd.DataFrame], pd.Series]


def merged_by_key(df: DataFrame, keys: Sequence[str], how: MergingAggregate, name: str, held: int = 100_000) -> DataFrame:
    """One row per distinct ``keys`` with the aggregate of its rows as ``name``.

    Each task merges its own rows first and sends on one row per key, so a busy key costs no more
    than others. A task holds at most about ``held`` keys and sends partial results early beyond
    that. Null keys form groups too, but a whole-number key must have no nulls."""
    keys = list(keys)
    key_fields = df.select(*keys).schema.fields
    partial = T.StructType(key_fields + T.StructType.fromDDL(how.partial).fields)
    # Joined text columns of pandas can lie in several chunks, which Spark does not take.
    plain = {f.name: object for f in key_fields if isinstance(f.dataType, T.StringType)}
    result = T.StructType(key_fields + T.StructType.fromDDL(f"`{name}` {how.result}").fields)

    def merge(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return how.merge(pd.concat(parts).groupby(keys, dropna=False, sort=False)).reset_index().astype(plain)

    def merge_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[pd.DataFrame] = []
        for rows in batches:
            kept = [merge([*kept, pd.concat([rows[keys], how.start(rows)], axis=1)])]
            if len(kept[0]) > held:
                yield kept.pop()
        yield from kept

    def merge_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: list[pd.DataFrame] = []  # the newest key, which the next batch may go on with
        for parts in batches:
            done = merge([*last, parts])
            last = [done.iloc[-1:]]
            yield finished(done.iloc[:-1])
        yield from map(finished, last)

    def finished(parts: pd.DataFrame) -> pd.DataFrame:
        return parts[keys].assign(**{name: how.finish(parts)})

    sent = df.mapInPandas(merge_rows, partial).repartition(*keys).sortWithinPartitions(*keys)
    return sent.mapInPandas(merge_sorted, result)


def weighted_mean(value: str, weight: str) -> MergingAggregate:
    """Sum of value × weight over the sum of weights; null where the weights add up to 0."""
    return MergingAggregate(
        partial="weighted double, weights double",
        result="double",
        start=lambda rows: pd.DataFrame({"weighted": rows[value] * rows[weight], "weights": rows[weight].astype(float)}),
        merge=lambda groups: groups[["weighted", "weights"]].sum(),
        finish=lambda parts: parts["weighted"] / parts["weights"].where(parts["weights"] != 0),
    )
