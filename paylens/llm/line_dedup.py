"""Lines that repeat an earlier line of the corpus, exactly or within a few edits.

Two lines within ``edits`` edits of each other share at least one of ``edits + 1`` segments
of the shorter one, at nearly the same place. So each distinct line is filed under its own
segments, and looked up under those pieces of it that could be a segment of a line of its
length or a little less. Lines that meet are compared with a bit-parallel edit distance over
the band of cells that can stay within the threshold. All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.row_keys import row_key
from paylens.session import shared_dir

# Where a line stands, in the order of the corpus.
_PLACE = ["row", "mark", "number"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def edit_distance(short: Column, long: Column, most: int) -> Column:
    """Edit distance of two texts if it is at most ``most``, else a number above it.

    ``long`` has as many code points as ``short`` or up to ``most`` more. What both begin and
    end with is left aside. Over the rest, a column of the distance table is kept as two words
    of ``2 * most + 1`` bits, which say where the value rises and falls from cell to cell
    around the diagonal.
    """
    full = (1 << 2 * most + 1) - 1

    def step(s: Column, x: Column) -> Column:
        up, down = s["up"], s["down"]
        diagonal = (x.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(x).bitwiseOR(down).bitwiseAND(F.lit(full))
        return _with(diagonal, lambda d: _with(
            down.bitwiseOR(F.lit(full).bitwiseXOR(d.bitwiseOR(up))), lambda right: F.struct(
                d.bitwiseAND(up).bitwiseOR(F.lit(full).bitwiseXOR(F.shiftright(d, 1).bitwiseOR(right))).alias("up"),
                F.shiftright(d, 1).bitwiseAND(right).alias("down"), (s["n"] + 1).alias("n"), s["gap"].alias("gap"),
                (s["d"] + F.when(s["n"] >= s["gap"], 1 - F.call_function("shiftright", d, most - s["gap"])
                                 .bitwiseAND(F.lit(1))).otherwise(0)).alias("d"))))

    def compare(t: Column) -> Column:
        a, b, gap = t["a"], t["b"], F.size(t["b"]) - F.size(t["a"])
        # For each place in the long text, the places around it in the short one that equal it.
        equal = F.transform(b, lambda c, j: sum(
            (F.when(F.get(a, j + (k - most)) == c, 1 << k).otherwise(0) for k in range(1, 2 * most + 1)),
            F.when(F.get(a, j - most) == c, 1).otherwise(0)))
        start = F.struct(F.lit(((1 << most + 1) - 1) << most).alias("up"), F.lit(0).alias("down"),
                         F.lit(0).alias("n"), gap.alias("gap"), gap.alias("d"))
        return F.aggregate(equal, start, step, lambda s: s["d"])

    pair = F.struct(_characters(short).alias("a"), _characters(long).alias("b"))
    return _with(pair, lambda t: _with(_unlike_from_end(t), lambda u: _with(_unlike_from_end(u), compare)))


def _unlike_from_end(pair: Column) -> Column:
    """Both lists backwards, without the end that they share; twice gives the part that differs."""
    def rest(t: Column) -> Column:
        differs = F.array_position(F.zip_with(t["a"], t["b"], lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
        return _with(F.when(differs > 0, differs).otherwise(F.size(t["a"]) + 1), lambda first: F.struct(
            *[F.slice(t[n], first, F.size(t[n]) + 1).alias(n) for n in "ab"]))
    return _with(F.struct(*[F.reverse(pair[n]).alias(n) for n in "ab"]), rest)


def _characters(text: Column) -> Column:
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(text, ""))


def _segment(size: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start and length of a segment of a line of ``size``: the last ones are one longer."""
    short, longer = F.floor(size / (edits + 1)).cast("int"), F.pmod(size, F.lit(edits + 1)).cast("int")
    first_longer = (edits + 1) - longer
    start = F.lit(number) * short + F.greatest(F.lit(0), F.lit(number) - first_longer)
    return start.cast("int"), short + F.when(F.lit(number) >= first_longer, 1).otherwise(0)


def _filed(line: Column, size: Column, edits: int) -> Column:
    """Keys of a line's own segments."""
    keys = []
    for number in range(edits + 1):
        start, length = _segment(size, number, edits)
        keys.append(F.xxhash64(F.substring(line, start + 1, length), size, F.lit(number)))
    return F.array(*keys)


def _looked_up(line: Column, size: Column, edits: int) -> Column:
    """Keys of the pieces of a line that can be a segment of a line up to ``edits`` shorter.

    If the first edits before and after a segment are counted from either end, the segment
    can only have moved so far; other places need not be tried.
    """
    keys = []
    for less in range(edits + 1):
        other = size - less
        for number in range(edits + 1):
            start, length = _segment(other, number, edits)
            after = edits - number
            for shift in range(max(-number, less - after), min(number, less + after) + 1):
                keys.append(F.xxhash64(F.substring(line, start + shift + 1, length), other, F.lit(number)))
    return F.array(*keys)


def _row() -> list[Column]:
    """What a row is known by: its id, and a hash of its text, since rows may share an id."""
    return [row_key().alias("row"), F.xxhash64("text").alias("mark")]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a visible character."""
    return (docs.select(*_row(), F.posexplode(F.split("text", "\n")).alias("number", "line"))
            .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("id", F.xxhash64("line")))


def _meeting_lines(near: DataFrame, edits: int) -> DataFrame:
    """``id`` of the lines that share a key with another one; a line's own segments are among its keys."""
    keyed = near.select("id", F.explode(_looked_up(F.col("line"), F.col("size"), edits)).alias("key"))
    key = Window.partitionBy("key")
    return (keyed.withColumn("least", F.min("id").over(key)).withColumn("most", F.max("id").over(key))
            .filter("least < most").select("id").distinct())


def _letter_pairs(line: Column) -> Column:
    """64 bits, each flipped once for every pair of neighbouring characters that falls on it.

    An edit replaces at most two such pairs by two others, so it flips at most four bits.
    """
    def flip(chars: Column) -> Column:
        bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(F.get(chars, i - 1), F.get(chars, i)), F.lit(64)))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars) - 1), F.lit(0).cast("long"), lambda x, i: x.bitwiseXOR(bit(i)))
    return F.get(F.transform(F.array(_characters(line)), flip), 0)


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``(row, mark, number)`` of every line that repeats an earlier one; lines count from 0.

    ``row`` is the document's ``doc_id``, or a number after all usual ids where it has none, and
    ``mark`` a hash of its text. Earlier means a smaller row, or a smaller number in the same
    document. A line repeats another if they are equal, or if both have at least ``min_chars``
    code points and differ by at most ``edits`` edits. Lines without visible characters never
    repeat. Rows that share an id are told apart by their texts; equal rows are one document.
    """
    shared_dir(docs.sparkSession)
    lines = _lines(docs)
    # Texts and places apart: both uses of the texts can then share one shuffle.
    texts = lines.groupBy("id").agg(F.first("line").alias("line"))
    first = lines.groupBy("id").agg(F.min(F.struct(*_PLACE)).alias("first"), F.count(F.lit(1)).alias("times"))
    near = texts.withColumn("size", F.length("line")).filter(F.col("size") >= min_chars)
    rows = (near.join(_meeting_lines(near, edits), "id").join(first.drop("times"), "id")
            .withColumn("pairs", _letter_pairs(F.col("line"))).checkpoint())
    filed = rows.select(F.struct("id", "pairs").alias("a"), F.explode(_filed(F.col("line"), F.col("size"), edits)).alias("key"))
    looked = rows.select(F.struct("id", "pairs").alias("b"), F.explode(_looked_up(F.col("line"), F.col("size"), edits)).alias("key"))
    alike = F.bit_count(F.col("a.pairs").bitwiseXOR(F.col("b.pairs"))) <= 4 * edits
    pairs = (filed.join(looked, (filed.key == looked.key) & (F.col("a.id") != F.col("b.id")) & alike)
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct().checkpoint())
    side = lambda name: rows.select(F.col("id").alias(name), F.struct("line", "first").alias(f"{name}_line"))
    # Comparing takes long for so few rows, so they are spread anew.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    close = (pairs.join(side("a"), "a").join(side("b"), "b").repartition(parts).checkpoint()
             .filter(edit_distance(F.col("a_line.line"), F.col("b_line.line"), edits) <= edits))
    later = close.select(F.when(F.col("a_line.first") > F.col("b_line.first"), F.col("a")).otherwise(F.col("b")).alias("id")).distinct()
    # Stored, and without the many lines that occur once: a very common line can then be split.
    repeats = (first.join(later.withColumn("near", F.lit(True)), "id", "left")
               .filter(F.col("near") | (F.col("times") > 1)).select("id", "first", "near").checkpoint())
    return (lines.select(*_PLACE, "id").join(repeats, "id")
            .filter(F.col("near") | (F.struct(*_PLACE) != F.col("first"))).select(*_PLACE))


def line_report(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``n_removed`` and ``removed_lines``.

    Null texts have no lines. Rows without ``doc_id`` come after all others. Other columns are
    ignored.
    """
    gone = repeated_lines(docs, edits, min_chars).groupBy("row", "mark").agg(F.sort_array(F.collect_set("number")).alias("gone"))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    return (docs.select(F.col("doc_id").cast("long"), F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"), *_row())
            .join(gone, ["row", "mark"], "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines")))


def without_repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines taken out of the texts; every row stays, if only empty."""
    gone = (repeated_lines(docs, edits, min_chars).groupBy(F.col("row").alias("_row"), F.col("mark").alias("_mark"))
            .agg(F.map_from_arrays(F.collect_set("number"), F.collect_set("number")).alias("_gone")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.map_contains_key("_gone", i)), "\n")
    row, mark = _row()
    return (docs.join(gone, (row == F.col("_row")) & (mark == F.col("_mark")), "left")
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)).select(*docs.columns))
