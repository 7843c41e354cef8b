"""The per-key stream state functions against plain per-row loops: random ticks (with
null prices and volumes, repeated tick ids and rows already seen) fed in several
micro-batches must give the same rows and the same carried state."""

import math
import random

import pandas as pd
import pytest

from tidewater.streaming import stateful


class FakeState:
    """Stands in for Spark's GroupState in these Python-only tests."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = tuple(value)


def _ticks(rng: random.Random, n: int) -> pd.DataFrame:
    rows = []
    for t in range(1, n + 1):
        price = None if rng.random() < 0.15 else float(rng.choice([5.0, 7.5, 7.5, 9.0, rng.uniform(1, 20)]))
        volume = None if rng.random() < 0.1 else rng.randint(0, 50)
        rows.append((t, price, volume))
        if rng.random() < 0.1:
            rows.append((t, price, volume))  # a re-delivered copy
    frame = pd.DataFrame(rows, columns=["tick_id", "price", "volume"])
    frame["volume"] = frame["volume"].astype("Int32")
    return frame


def _batches(rng: random.Random, frame: pd.DataFrame, k: int) -> list[pd.DataFrame]:
    """Cut into k arrival batches in tick order, each shuffled, some repeating older rows."""
    cuts = sorted(rng.sample(range(1, len(frame)), k - 1)) if len(frame) > k else []
    bounds = [0, *cuts, len(frame)]
    parts = [frame.iloc[a:b] for a, b in zip(bounds, bounds[1:])]
    out = []
    for i, p in enumerate(parts):
        if i and rng.random() < 0.5:
            p = pd.concat([p, parts[i - 1].tail(2)])  # an older row arrives again
        out.append(p.sample(frac=1, random_state=rng.randint(0, 10**6)))
    return out


def _run(fn, batches):
    state, frames = FakeState(), []
    for b in batches:
        frames += list(fn(("S",), iter([b, b.iloc[:0]]), state))
    return (pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()), state.value


def _unique(frame):
    return frame.sort_values("tick_id", kind="stable").drop_duplicates("tick_id")


def _naive_running(frame):
    rows, vol, psum, pcnt, lo, lo_t, hi, hi_t = [], 0, 0.0, 0, None, None, None, None
    for t, p, v in _unique(frame).itertuples(index=False):
        vol += 0 if pd.isna(v) else int(v)
        if not pd.isna(p):
            psum, pcnt = psum + p, pcnt + 1
            if lo is None or p < lo:
                lo, lo_t = p, t
            if hi is None or p > hi:
                hi, hi_t = p, t
        rows.append((t, vol, lo, hi, psum / pcnt if pcnt else None, lo_t, hi_t))
    return rows


def _norm(x):
    if x is None or x is pd.NA or (isinstance(x, float) and math.isnan(x)):
        return None
    return round(float(x), 9)


@pytest.mark.parametrize("seed", range(8))
def test_running_stats_equal_row_loop(seed):
    rng = random.Random(seed)
    frame = _ticks(rng, rng.randint(1, 120))
    out, _ = _run(stateful.running_tick_stats_state, _batches(rng, frame, rng.randint(1, 5)))
    got = [
        tuple(_norm(x) for x in r)
        for r in out[["tick_id", "run_volume", "min_price", "max_price", "mean_price", "min_tick", "max_tick"]].itertuples(index=False)
    ]
    want = [tuple(_norm(x) for x in r) for r in _naive_running(frame)]
    assert got == want


@pytest.mark.parametrize("seed", range(8))
def test_count_reset_equal_row_loop(seed):
    rng = random.Random(seed)
    frame = _ticks(rng, rng.randint(1, 120))
    size = rng.choice([1, 3, 10])
    out, state = _run(stateful.count_reset_state_fn(size), _batches(rng, frame, rng.randint(1, 5)))
    want, n, partial = [], 0, 0
    for t, _, v in _unique(frame).itertuples(index=False):
        n += 1
        partial += 0 if pd.isna(v) else int(v)
        if n % size == 0:
            want.append(("S", n // size, partial, t))
            partial = 0
    got = [tuple(r) for r in out.itertuples(index=False)] if len(out) else []
    assert [tuple(int(x) if not isinstance(x, str) else x for x in r) for r in got] == want
    assert state[1:] == (n, partial)


@pytest.mark.parametrize("seed", range(8))
def test_buffered_flush_equal_row_loop(seed):
    rng = random.Random(seed)
    frame = _ticks(rng, rng.randint(1, 120))
    threshold = rng.choice([1, 4, 10])
    out, state = _run(stateful.buffered_flush_state_fn(threshold), _batches(rng, frame, rng.randint(1, 5)))
    unique = list(_unique(frame).itertuples(index=False))
    released = len(unique) // threshold * threshold
    want = [("S", t, i // threshold + 1, _norm(p), None if pd.isna(v) else int(v)) for i, (t, p, v) in enumerate(unique[:released])]
    got = [(s, int(t), int(f), _norm(p), None if v is pd.NA or v is None else int(v)) for s, t, f, p, v in out.itertuples(index=False)] if len(out) else []
    assert got == want
    assert list(state[2]) == [t for t, _, _ in unique[released:]]
    assert state[1] == released // threshold
