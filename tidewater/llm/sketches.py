"""Document fingerprints that tell how far two versions are apart.

A fingerprint is an invertible Bloom lookup table of a text's paragraphs, which are short pieces
that end where their own characters say so; an edit changes only those around it. Each paragraph's
64-bit digest is XORed into three cells, one for each hash function, along with a check value.
Cells of two versions subtract to a table of just the paragraphs that only one of them has. A cell
that holds a single one gives it away by its check value; taking that one out of its other cells
frees more, until the table is empty. Where it does not empty, a larger table is tried.

Cells are rows, and empty ones are not stored. All steps group by document first, so Spark
shuffles nothing between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage

#: A paragraph ends with its line, or at the first mark or rare letter after 16 characters. As
#: the place depends on the text alone, paragraphs behind an insertion soon fall as before. A
#: stretch without any such character is cut after 400.
PARAGRAPH = r"[^\n]{16,399}?[.!?;:,|。、!?kqxzjKQXZJ7]|[^\n]{1,400}"
#: Base-two logarithm of the cells per hash function: in the fingerprint that is returned, and at
#: most; and of how many times the paragraphs of both versions a table for comparison has.
STORED, LARGEST, ROOM = 3, 21, 6
#: Steps that take out single digests, each for the cells of one hash function in turn.
STEPS = 4


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs. Null and empty texts have none."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _cell(table: Column, check: Column, function: int) -> Column:
    """Number of a digest's cell. A ``table`` is its own number times 32 plus its size, as a
    logarithm; a cell is the table's number, the hash function's and the place within."""
    place = F.shiftright(check, LARGEST * function).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), table % 32) - 1)
    return F.shiftleft(table.cast("long"), 24) + (function << 22) + place


def _combined(cells: DataFrame) -> DataFrame:
    """Cells with the same number XORed; empty ones go."""
    sums = cells.groupBy("key", "cell").agg(F.bit_xor("k").alias("k"), F.bit_xor("c").alias("c"), F.sum("n").alias("n"))
    return sums.where("k <> 0 OR c <> 0 OR cell < 0")


def _taken_out(cells: DataFrame, function: int, pairs: int) -> DataFrame:
    """Take the digests that are alone in a cell of one hash function out of all of their cells,
    and count them in cell -1 of the first pair of versions, -2 of the second, and so on."""
    table = F.shiftright("cell", 24)
    in_turn = (F.col("cell") >= 0) & (table < pairs * 32) & (F.shiftright("cell", 22).bitwiseAND(3) == function)
    none = F.lit(0).cast("long")
    others = [F.struct(_cell(table, F.col("c"), i).alias("cell"), F.col("k"), F.col("c"), none.alias("n")) for i in range(3) if i != function]
    found = F.struct((-1 - F.shiftright(table, 5)).alias("cell"), none.alias("k"), none.alias("c"), F.lit(1).cast("long").alias("n"))
    after = F.when(in_turn & (F.xxhash64("k", F.lit(1)) == F.col("c")), F.array(found, *others)).otherwise(F.array(F.struct("cell", "k", "c", "n")))
    return cells.select("key", F.explode(after).alias("x")).select("key", "x.*")


def _compared(frame: DataFrame, pairs: list[tuple[str, str]], stored: list[str], carried: list[str], room: int) -> DataFrame:
    """One row per key: ``differ`` (null where a table did not empty), ``prints`` and ``carried``."""

    def tabled(number: int, level: Column | int, *versions: str) -> list[Column]:
        table = (F.lit(number * 32) + level).cast("long")
        return [F.transform(v, lambda k: F.struct(table.alias("table"), k.alias("k"))) for v in versions]

    def level(one: str, two: str) -> Column:
        wanted = F.ceil(F.log2(F.size(one) + F.size(two) + F.lit(1.0))).cast("int") + room
        return F.greatest(F.lit(0), F.least(F.lit(LARGEST), wanted))

    tables = [x for i, pair in enumerate(pairs) for x in tabled(i, level(*pair), *pair)]
    tables += [x for i, v in enumerate(stored, len(pairs)) for x in tabled(i, STORED, v)]
    notes = F.array(*(F.struct(F.lit(-100 - i).cast("long").alias("table"), F.col(c).cast("long").alias("k")) for i, c in enumerate(carried)))
    digests = frame.select("key", F.explode(F.concat(notes, *tables)).alias("d")).select("key", "d.table", "d.k", F.xxhash64("d.k", F.lit(1)).alias("c"))
    placed = F.array(*(_cell(F.col("table"), F.col("c"), i) for i in range(3)))
    cells = digests.select("key", "k", "c", F.lit(0).cast("long").alias("n"), F.explode(F.when(F.col("table") < 0, F.array("table")).otherwise(placed)).alias("cell"))
    cells = _combined(cells)
    for step in range(STEPS):
        cells = _combined(_taken_out(cells, step % 3, len(pairs)))

    number, cell = F.shiftright("cell", 29), F.col("cell")
    differ = [F.when(F.count(F.when(number == i, 1)) == 0, F.coalesce(F.sum(F.when(cell == -1 - i, F.col("n"))), F.lit(0))).alias(f"differ{i}") for i in range(len(pairs))]
    hexed = F.struct(F.col("cell").bitwiseAND((1 << 24) - 1).alias("at"), F.concat(*(F.lpad(F.hex(c), 16, "0") for c in ("k", "c"))).alias("text"))
    prints = [F.array_sort(F.collect_list(F.when(number == i, hexed))).alias(f"print{i}") for i in range(len(pairs), len(pairs) + len(stored))]
    values = [F.max(F.when(cell == -100 - i, F.col("k"))).alias(c) for i, c in enumerate(carried)]
    rows = cells.groupBy("key").agg(*differ, *prints, *values)
    texts = [F.lower(F.array_join(F.transform(f"print{i}", lambda x: F.concat(F.lpad(F.hex(x["at"]), 6, "0"), x["text"])), "")).alias(v) for i, v in enumerate(stored, len(pairs))]
    return rows.select("key", *(f"differ{i}" for i in range(len(pairs))), *texts, *carried)


def compare(frame: DataFrame, pairs: list[tuple[str, str]], stored: list[str] = (), carried: list[str] = ()) -> DataFrame:
    """Compare versions of texts, given as columns of paragraph digests beside a unique ``key``.

    Per key: ``differ0``, ``differ1`` ... count the paragraphs that only one version of each of
    the ``pairs`` has; the ``stored`` columns become fingerprints, the cells of a small table in
    hexadecimal, which is empty for no paragraphs; ``carried`` whole numbers come along, null as
    null. Keys whose tables do not empty are compared again with larger ones."""
    done = stage(_compared(frame, pairs, list(stored), list(carried), ROOM), "sketches")
    failed = reduce(Column.__or__, (F.col(f"differ{i}").isNull() for i in range(len(pairs))))
    room = ROOM
    while not (again := done.where(failed).select("key")).isEmpty():
        room += 3
        more = _compared(frame.join(again, "key", "left_semi"), pairs, list(stored), list(carried), room)
        done = stage(done.where(~failed).union(more), "sketches")
    return done


def likeness(differ: Column, paragraphs: Column) -> Column:
    """Shared paragraphs as a part of all, from 0 to 1, given how many differ and how many both
    versions have together; two texts without any are alike."""
    return F.when(paragraphs == 0, 1.0).otherwise((paragraphs - differ) / (paragraphs + differ))
