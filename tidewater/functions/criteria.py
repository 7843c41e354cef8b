"""Document-style criteria to a Spark Column.

``{"age": {"$gt": 30}, "$or": [{"email": None}, {"name": "Ann"}]}`` becomes
``(age > 30) AND (email IS NULL OR name = 'Ann')``. Supported: equality (``None``
matches null or absent fields), ``$lt``, ``$lte``, ``$gt``, ``$gte``, ``$ne``, ``$in``,
``$or``, ``$and`` and implicit AND between keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPARE = {
    "$lt": lambda c, v: c < v,
    "$lte": lambda c, v: c <= v,
    "$gt": lambda c, v: c > v,
    "$gte": lambda c, v: c >= v,
    "$ne": lambda c, v: c.isNotNull() if v is None else ~c.eqNullSafe(F.lit(v)),
    "$in": lambda c, v: c.isin(list(v)),
}


def _field(name: str, cond: Any) -> Column:
    col = F.col(name)
    if isinstance(cond, Mapping) and cond and all(k.startswith("$") for k in cond):
        parts = [_COMPARE[op](col, value) for op, value in cond.items()]
        return _and(parts)
    if cond is None:
        return col.isNull()
    return col == F.lit(cond)


def _and(parts: list[Column]) -> Column:
    out = F.lit(True)
    for p in parts:
        out = out & p
    return out


def criteria_column(criteria: Mapping[str, Any]) -> Column:
    parts = []
    for key, value in criteria.items():
        if key == "$or":
            alt = F.lit(False)
            for sub in value:
                alt = alt | criteria_column(sub)
            parts.append(alt)
        elif key == "$and":
            parts.append(_and([criteria_column(sub) for sub in value]))
        else:
            parts.append(_field(key, value))
    return _and(parts)
