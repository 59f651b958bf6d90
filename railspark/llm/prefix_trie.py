"""The tree of beginnings that conversations share, found by hashing blocks of turns.

Every sequence of first turns is a node, known by a digest of these turns.  Conversations are
first grouped by whole blocks of ``BLOCK`` turns.  Where all conversations that reach a block
go through the same one, its turns have the same members and need no further grouping.  Only
inside blocks where they part are single turns grouped, and there one row stands for all
conversations with the same block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.arrow import map_rows
from railspark.session import cut_lineage

BLOCK = 4
# Conversation ids are joined in runs of 2 ** 16 neighbouring ids before they are digested.
ID_BITS = 16


def _beginnings(conv_id, roles, texts):
    """Digests of the first 0, 1, 2 ... turns, and the UTF-8 bytes of each turn's text."""
    running = hashlib.blake2b(digest_size=16)
    nodes, sizes = [running.digest()], [0]
    for role, text in zip(roles or (), texts or ()):
        role, text = (role or "").encode(), (text or "").encode()
        running.update(b"%d %d " % (len(role), len(text)) + role + text)
        nodes.append(running.digest())
        sizes.append(len(text))
    yield conv_id, nodes[-1], nodes, sizes


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each node, from runs of ids sorted by node."""
    current, running = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.binary()),
                                           pa.array([running.hexdigest()])],
                                          names=["node", "ends_sha256"])

    for batch in batches:
        for node, ids in zip(*(batch.column(i).to_pylist() for i in (0, 2))):
            if node == current:
                running.update(b"," + ids.encode())
                continue
            if running:
                yield finished()
            current, running = node, hashlib.sha256(ids.encode())
    if running:
        yield finished()


def end_digests(ends: DataFrame) -> DataFrame:
    """For rows (node, conv_id): SHA-256 of each node's ids, ascending and comma-joined.

    Ids are whole numbers; rows without one are left out.  Runs of neighbouring ids are
    joined in parallel, so that only their text passes one task in order.
    """
    runs = ends.filter("conv_id is not null") \
        .groupBy("node", F.shiftright("conv_id", ID_BITS).alias("run")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return runs.repartition("node").sortWithinPartitions("node", "run") \
        .mapInArrow(_digested, "node binary, ends_sha256 string")


def _grouped_nodes(sequences: DataFrame) -> DataFrame:
    """One row per node below the root: its parent, depth, text size, members and first member."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("nodes") - 1, F.lit(1)), F.lit(BLOCK))
    blocks = sequences.filter(F.size("nodes") > 1) \
        .select("first", "n_convs", "nodes", "sizes", F.explode(starts).alias("depth")) \
        .select("first", "n_convs", "depth", F.slice("nodes", F.col("depth"), BLOCK + 1).alias("nodes"),
                F.slice("sizes", F.col("depth") + 1, BLOCK).alias("sizes"))
    blocks = cut_lineage(
        blocks.groupBy(F.element_at("nodes", 1).alias("before"), F.element_at("nodes", -1).alias("after"))
        .agg(F.min("first").alias("first"), F.sum("n_convs").alias("n_convs"),
             F.first("depth").alias("depth"), F.first("nodes").alias("nodes"),
             F.first("sizes").alias("sizes")))
    unparted = blocks.groupBy("before").agg(F.count("*").alias("n"), F.first("after").alias("after")) \
        .filter("n = 1").select("after")

    def turns(rows: DataFrame) -> DataFrame:
        each = rows.select("first", "n_convs", "depth", "nodes", F.posexplode("sizes").alias("at", "size"))
        return each.select(F.element_at("nodes", F.col("at") + 2).alias("node"),
                           F.element_at("nodes", F.col("at") + 1).alias("parent"),
                           (F.col("depth") + F.col("at")).cast("long").alias("depth"),
                           "size", "n_convs", "first")

    parted = turns(blocks.join(unparted, "after", "left_anti")).groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "size")],
        F.sum("n_convs").alias("n_convs"), F.min("first").alias("first"))
    return turns(blocks.join(unparted, "after", "left_semi")).unionByName(parted)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of all beginnings of ``conversations``.

    ``conversations`` has a whole number ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text``.  Each node's members are the conversations that begin with its
    turns; all of them begin with the root, which has none.  Returns

    - ``conv_id``: the smallest member, ``depth``: the number of turns,
      ``parent_conv_id``: the ``conv_id`` of the node with one turn less (null at the root)
    - ``n_convs``: members, ``n_children``: nodes with one turn more, ``n_leaves``: nodes
      without children from here on
    - ``saved_bytes``: bytes of text that need no second pass from here on if each node is
      handled once instead of once per member
    - ``ends_sha256``: SHA-256 of the ids of members that end here (ascending, comma-joined)

    Null roles and texts are empty, null or empty arrays have no turns.  Each row is a
    conversation, repeated ids too.  Rows without an id count as members, but a node takes
    its id from others if it can, and they are not in the digest.  Without rows there are no
    nodes.  Other columns are ignored.
    """
    rows = cut_lineage(map_rows(
        conversations.select(F.col("conv_id").cast("long"), "turns.role", "turns.text"),
        lambda: _beginnings, "conv_id long, last binary, nodes array<binary>, sizes array<long>"))
    # Equal conversations are one sequence from here on.  ``first`` is a node's first member,
    # with the sequence that it has.
    member = F.struct(F.col("conv_id").isNull().alias("unnamed"), "conv_id", "last").alias("first")
    sequences = cut_lineage(rows.select("last", member, "nodes", "sizes").groupBy("last").agg(
        F.min("first").alias("first"), F.count("*").alias("n_convs"),
        F.first("nodes").alias("nodes"), F.first("sizes").alias("sizes")))
    root = sequences.agg(F.first(F.element_at("nodes", 1)).alias("node"), F.sum("n_convs").alias("n_convs"),
                         F.min("first").alias("first")).filter("node is not null") \
        .select("node", F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
                F.lit(0).cast("long").alias("size"), "n_convs", "first")
    nodes = cut_lineage(_grouped_nodes(sequences).unionByName(root))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # A first member stays first further down, so the nodes of one first member are a chain to
    # the end of its turns.  Below a node lie the rest of its own chain and whole other chains.
    onward = Window.partitionBy("first").orderBy(F.desc("depth"))
    nodes = cut_lineage(nodes.withColumn("leaves", F.sum((F.col("n_children") == 0).cast("long")).over(onward))
                        .withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("size")).over(onward)))
    chains = nodes.groupBy(F.col("first.last").alias("last")).agg(
        F.min("depth").cast("int").alias("top"), F.max("leaves").alias("leaves"), F.max("saved").alias("saved"))
    above = chains.join(sequences.select("last", "nodes"), "last") \
        .select(F.explode(F.slice("nodes", 1, F.col("top"))).alias("node"), "leaves", "saved") \
        .groupBy("node").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))
    ends = end_digests(rows.select(F.col("last").alias("node"), "conv_id"))
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(above, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        F.col("first.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_bytes"),
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
