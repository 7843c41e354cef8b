"""State functions for ``groupBy(...).applyInPandasWithState``.

Each function receives the rows of one key that arrived in a micro-batch (in no
particular order), sorts them by the order column, drops rows already seen (an order
value not above the last one processed for the key, or repeated within the batch) and
carries compact state to the next batch. State lives in the query checkpoint, so a
restarted query continues exactly where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def _batch(pdfs: Iterator[pd.DataFrame], order: str, last: int | None) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    rows = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
    rows = rows.drop_duplicates(subset=[order], keep="first")
    if last is not None:
        rows = rows[rows[order] > last]
    return rows.reset_index(drop=True)


# ---- per-symbol running statistics -------------------------------------------------
RUNNING_STATE = (
    "last_tick long, run_volume long, psum double, pcnt long, "
    "min_p double, min_t long, max_p double, max_t long"
)
RUNNING_OUT = (
    "symbol string, tick_id long, run_volume long, min_price double, max_price double, "
    "mean_price double, min_tick long, max_tick long"
)


def _running_extreme(values: np.ndarray, ticks: np.ndarray, start_v, start_t, smaller: bool):
    """Running extreme and the earliest tick holding it, continuing from (start_v,
    start_t); NaN values are skipped. Vectorised: a row sets a new extreme when it beats
    every earlier value strictly, and each row reads the latest such row."""
    n = len(values)
    sign = 1.0 if smaller else -1.0
    has = ~np.isnan(values)
    keyed = np.where(has, values * sign, np.inf)
    started = start_v is not None and not np.isnan(start_v)
    start_k = start_v * sign if started else np.inf
    best_before = np.minimum.accumulate(np.concatenate(([start_k], keyed)))[:-1]
    seen_before = np.concatenate(([started], np.logical_or.accumulate(has)[:-1])) | started
    is_new = has & (~seen_before | (keyed < best_before))
    latest = np.maximum.accumulate(np.where(is_new, np.arange(n), -1))
    found = latest >= 0
    at = np.maximum(latest, 0)
    start_vf = float(start_v) if started else np.nan
    start_tf = float(start_t) if start_t is not None else np.nan
    best_v = np.where(found, values[at], start_vf)
    best_t = np.where(found, ticks[at].astype("float64"), start_tf)
    return best_v, best_t


def running_tick_stats_state(key, pdfs, state):
    """Per tick: running volume sum, min/max/mean price and the earliest extreme ticks."""
    prev = state.get if state.exists else (None, 0, 0.0, 0, None, None, None, None)
    last, run_vol, psum, pcnt, min_p, min_t, max_p, max_t = prev
    rows = _batch(pdfs, "tick_id", last)
    if rows.empty:
        return
    price = rows["price"].astype("float64").to_numpy()
    vol = rows["volume"].astype("float64").fillna(0).to_numpy()
    ticks = rows["tick_id"].to_numpy()
    run_volume = run_vol + np.cumsum(vol).astype("int64")
    has = ~np.isnan(price)
    sums = psum + np.cumsum(np.where(has, price, 0.0))
    counts = pcnt + np.cumsum(has.astype("int64"))
    lo_v, lo_t = _running_extreme(price, ticks, min_p, min_t, smaller=True)
    hi_v, hi_t = _running_extreme(price, ticks, max_p, max_t, smaller=False)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(counts > 0, sums / np.maximum(counts, 1), np.nan)
    out = pd.DataFrame({
        "symbol": key[0],
        "tick_id": ticks,
        "run_volume": run_volume,
        "min_price": lo_v,
        "max_price": hi_v,
        "mean_price": mean,
        "min_tick": pd.array(np.where(np.isnan(lo_t), pd.NA, lo_t), dtype="Int64"),
        "max_tick": pd.array(np.where(np.isnan(hi_t), pd.NA, hi_t), dtype="Int64"),
    })
    def _opt(x):
        return None if x is None or (isinstance(x, float) and np.isnan(x)) else x
    state.update((
        int(ticks[-1]), int(run_volume[-1]), float(sums[-1]), int(counts[-1]),
        _opt(float(lo_v[-1])), None if np.isnan(lo_t[-1]) else int(lo_t[-1]),
        _opt(float(hi_v[-1])), None if np.isnan(hi_t[-1]) else int(hi_t[-1]),
    ))
    yield out


# ---- count-based triggers --------------------------------------------------------------
COUNT_STATE = "last_tick long, n long, total long"
TRIGGER_OUT = "symbol string, n_ticks long, total_volume long"


def count_trigger_state_fn(every: int):
    """Emit the cumulative tick count and volume at every ``every``-th tick of a key."""

    def fn(key, pdfs, state):
        last, n, total = state.get if state.exists else (None, 0, 0)
        rows = _batch(pdfs, "tick_id", last)
        if rows.empty:
            return
        vol = rows["volume"].astype("float64").fillna(0).to_numpy().astype("int64")
        pos = n + np.arange(1, len(rows) + 1)
        cum = total + np.cumsum(vol)
        state.update((int(rows["tick_id"].iloc[-1]), int(pos[-1]), int(cum[-1])))
        hit = pos % every == 0
        if hit.any():
            yield pd.DataFrame({"symbol": key[0], "n_ticks": pos[hit], "total_volume": cum[hit]})

    return fn


RESET_OUT = "symbol string, block long, block_volume long, last_tick long"


def count_reset_state_fn(size: int):
    """Sum the volume of each complete block of ``size`` consecutive ticks, then clear.
    State: last tick, ticks seen so far, and the open block's partial sum."""

    def fn(key, pdfs, state):
        last, n, partial = state.get if state.exists else (None, 0, 0)
        rows = _batch(pdfs, "tick_id", last)
        if rows.empty:
            return
        vol = rows["volume"].astype("float64").fillna(0).to_numpy().astype("int64")
        ticks = rows["tick_id"].to_numpy()
        pos = n + np.arange(1, len(rows) + 1)
        # Volume since the open block began, carried in from earlier batches.
        cum = partial + np.cumsum(vol)
        hit = pos % size == 0
        ends = cum[hit]
        state.update((int(ticks[-1]), int(pos[-1]), int(cum[-1] - (ends[-1] if len(ends) else 0))))
        if len(ends):
            yield pd.DataFrame({
                "symbol": key[0],
                "block": pos[hit] // size,
                "block_volume": np.diff(ends, prepend=0),
                "last_tick": ticks[hit],
            })

    return fn


BUFFER_STATE = "last_tick long, flushes long, ticks array<long>, prices array<double>, volumes array<int>"
FLUSH_OUT = "symbol string, tick_id long, flush long, price double, volume int"


def buffered_flush_state_fn(threshold: int):
    """Hold ticks per key and release them ``threshold`` at a time; the buffer (fewer
    than ``threshold`` ticks) is kept in state across batches and restarts."""

    def fn(key, pdfs, state):
        if state.exists:
            last, flushes, ticks, prices, volumes = state.get
        else:
            last, flushes, ticks, prices, volumes = None, 0, [], [], []
        rows = _batch(pdfs, "tick_id", last)
        if rows.empty:
            return
        held = pd.DataFrame({
            "tick_id": pd.array(list(ticks), dtype="int64"),
            "price": pd.array(list(prices), dtype="Float64"),
            "volume": pd.array(list(volumes), dtype="Int32"),
        })
        new = pd.DataFrame({
            "tick_id": rows["tick_id"].astype("int64"),
            "price": rows["price"].astype("Float64"),
            "volume": rows["volume"].astype("Int32"),
        })
        buffer = pd.concat([held, new], ignore_index=True)
        released = len(buffer) // threshold * threshold
        kept = buffer.iloc[released:]
        state.update((
            int(rows["tick_id"].iloc[-1]),
            flushes + released // threshold,
            kept["tick_id"].tolist(),
            [None if pd.isna(p) else float(p) for p in kept["price"]],
            [None if pd.isna(v) else int(v) for v in kept["volume"]],
        ))
        if released:
            out = buffer.iloc[:released]
            yield pd.DataFrame({
                "symbol": key[0],
                "tick_id": out["tick_id"].to_numpy(),
                "flush": flushes + 1 + np.arange(released) // threshold,
                "price": out["price"].astype("float64").to_numpy(),
                "volume": out["volume"].array,
            })

    return fn
