"""A trie of conversations: every sequence of first turns that occurs, with who shares it.

Conversations that begin alike can share the work done on their common turns. Turn ids stand
in columns by position, and one ROLLUP over them counts all prefixes at once. A long
conversation goes on in further blocks of columns, keyed by the node at which the block before
it ended; where a conversation has no company left, its remaining turns are plain nodes of
their own. Subtree totals come from a second ROLLUP, over the nodes, from the last block to
the first. All steps are DataFrame operations.

A node is known by ``conv_id``, the smallest conversation that starts with it, and ``depth``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.stored import stored

# Turn columns of the first block, and the most that a later block has.
FIRST_BLOCK, LARGEST_BLOCK = 8, 32
# A turn id is the MD5 of role and text, followed by the size of the text.
_HASH, _ID = 16, 20

_NODE = ["conv_id", "depth"]


def _turn_id() -> Column:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * (_ID - _HASH), "0")))


def _last_text_bytes(path: Column) -> Column:
    size = F.conv(F.hex(F.substring(path, F.length(path) - (_ID - _HASH) + 1, F.lit(_ID - _HASH))), 16, 10).cast("long")
    return F.when(F.length(path) == 0, 0).otherwise(size)


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with their depth from 1 on and whether the conversation ends there."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (turns.filter(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long"), F.row_number().over(order).cast("long").alias("depth"),
                    _turn_id().alias("turn_id"), F.lead(F.lit(False), 1, True).over(order).alias("ends")))


def _columns(width: int) -> list[str]:
    return [f"t{i}" for i in range(width)]


def _path(width: int) -> Column:
    """The ids of a row's turns in one value, which says which node of the block it is."""
    return F.concat(F.lit(b""), *[F.coalesce(c, F.lit(b"")) for c in _columns(width)])


def _rollup(rows: DataFrame, width: int, *totals: Column) -> DataFrame:
    """Totals of every prefix of the turn columns under each ``prior`` node.

    Grouping by more columns than a conversation has turns gives no prefix; such rows go.
    """
    turns = _columns(width)
    level = (F.lit(width) - F.bit_count(F.grouping_id())).cast("long")
    found = rows.rollup("prior", *turns).agg(level.alias("level"), *totals).filter("level >= 0")
    last = F.element_at(F.array(*turns), F.greatest(F.col("level"), F.lit(1)).cast("int"))
    return found.filter((F.col("level") == 0) | last.isNotNull())


def _block(placed: DataFrame, members: DataFrame, start: int, width: int) -> DataFrame:
    """One row per member: its ``prior`` node, its next turns in columns, and whether it ends among them."""
    turns = placed.filter((F.col("depth") > start) & (F.col("depth") <= start + width))
    wide = turns.groupBy(F.col("conv_id").alias("_conv")).agg(
        *[F.max(F.when(F.col("depth") == start + 1 + i, F.col("turn_id"))).alias(t) for i, t in enumerate(_columns(width))],
        F.max("ends").alias("ends"))
    return (members.join(wide, F.col("conv_id") == F.col("_conv"), "left")
            .select("prior", "conv_id", *_columns(width), F.coalesce("ends", F.lit(True)).alias("ends"))
            .withColumn("path", _path(width)))


def _nodes(rows: DataFrame, start: int, width: int) -> DataFrame:
    """The nodes of one block with members, ends and parent; the first block includes the root."""
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    ends = rows.filter("ends").groupBy("prior", "path").agg(F.count(F.lit(1)).alias("n_ends"), F.array_join(ids, ",").alias("ended"))
    found = stored(_rollup(rows, width, F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
                   .withColumn("path", _path(width)).filter((F.col("level") > 0) | F.lit(start == 0)))
    parents = found.select("prior", F.col("path").alias("parent_path"), F.col("conv_id").alias("_parent"))
    up = F.substring("path", F.lit(1), F.length("path") - _ID)
    parent = F.when(F.col("level") == 1, F.col("prior")).when(F.col("level") > 1, F.col("_parent"))
    # First turns hang on the prior node itself, so that its many children need no join.
    return stored(found.withColumn("parent_path", F.when(F.col("level") > 1, up)).join(parents, ["prior", "parent_path"], "left")
                  .withColumn("parent_conv_id", parent).drop("_parent", "parent_path")
                  .join(ends, ["prior", "path"], "left")
                  .withColumns({"n_ends": F.coalesce("n_ends", F.lit(0)), "ended": F.coalesce("ended", F.lit("")),
                                "depth": F.col("level") + start}))


def _with_subtrees(nodes: DataFrame, width: int, below: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Nodes with leaves and savings of their subtrees, and the sums that ``prior`` nodes get from them.

    ``below`` holds the sums that nodes at the end of this block get from the next one.
    """
    alone = (F.col("level") == width) & (F.col("n_convs") == 1)  # what follows is one line of nodes
    leaf = F.when((F.col("n_ends") == F.col("n_convs")) | alone, 1).otherwise(0)
    own = nodes.withColumns({"leaf": leaf, "saved": (F.col("n_convs") - 1) * _last_text_bytes(F.col("path"))})
    if below is not None:
        own = (own.join(below.withColumn("level", F.lit(width).cast("long")), ["conv_id", "level"], "left")
               .withColumns({"leaf": F.coalesce("leaves_below", "leaf"), "saved": F.col("saved") + F.coalesce("saved_below", F.lit(0))}))
    sums = stored(_rollup(own, width, F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
                  .withColumn("path", _path(width)).select("prior", "path", "n_leaves", "saved_tokens"))
    up = sums.filter(F.length("path") == 0).select(F.col("prior").alias("conv_id"), F.col("n_leaves").alias("leaves_below"),
                                                   F.col("saved_tokens").alias("saved_below"))
    return nodes.join(sums, ["prior", "path"]), up


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, first: int = FIRST_BLOCK,
                largest: int = LARGEST_BLOCK) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turns) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are in order of ``turn``, null first, then of role and text. A null role or text is
    empty. ``conversations`` may list ids (``conv_id``) of conversations without turns. Rows
    without ``conv_id`` are left out, and repeated rows are turns of their own. No
    conversation at all gives no row.

    Columns: ``conv_id`` and ``depth`` name the node, ``parent_conv_id`` its parent (null for
    the root); ``n_convs`` counts the conversations that start with it, ``n_children`` its
    children, ``n_leaves`` the childless nodes in its subtree, itself included;
    ``saved_tokens`` sums, over its subtree, the bytes of each node's last text that sharing
    it saves; ``ended`` lists the conversations that end there, in order, joined by commas.

    The list of one node is a single value, so it must fit in 2 GB: about 200 million equal
    conversations.
    """
    placed = stored(_placed(turns))
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).filter(F.col("conv_id").isNotNull()))
    members = ids.distinct()
    root = members.agg(F.min("conv_id")).first()[0]
    members, start, width, blocks, tails = members.withColumn("prior", F.lit(root).cast("long")), 0, first, [], []
    while True:
        rows = stored(_block(placed, members, start, width))
        nodes = _nodes(rows, start, width)
        blocks.append((nodes, width))
        ends = (nodes.filter(F.col("level") == width)
                .select("prior", "path", F.col("conv_id").alias("node"), F.col("n_convs").alias("company")))
        going_on = stored(rows.filter("NOT ends").select("prior", "path", "conv_id").join(ends, ["prior", "path"]))
        start += width
        tails.append((going_on.filter("company = 1").select("conv_id"), start))
        members = going_on.filter("company > 1").select("conv_id", F.col("node").alias("prior"))
        if members.isEmpty():
            break
        width = min(2 * width, largest)
    found, below = [], None
    for nodes, width in reversed(blocks):
        nodes, below = _with_subtrees(nodes, width, below)
        found.append(nodes.select(*_NODE, "parent_conv_id", "n_convs", "n_leaves", "saved_tokens", "ended"))
    found += [_tail(placed, convs, start) for convs, start in tails]
    nodes = stored(reduce(DataFrame.unionByName, found))
    children = (nodes.filter(F.col("parent_conv_id").isNotNull())
                .groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    return (nodes.join(children, _NODE, "left")
            .select(*_NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens", "ended"))


def _tail(placed: DataFrame, convs: DataFrame, start: int) -> DataFrame:
    """Nodes after ``start`` of conversations that share them with no other."""
    one = F.lit(1).cast("long")
    return (placed.filter(F.col("depth") > start).join(convs, "conv_id")
            .select(*_NODE, F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), one.alias("n_leaves"),
                    F.lit(0).cast("long").alias("saved_tokens"),
                    F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise("").alias("ended")))
