"""A trie of conversation prefixes, with totals for the subtree below every prefix.

Conversations that start with the same turns share the nodes of these turns. A node's totals
are rolled up by centroid decomposition of the edges between nodes and their parents: a
component of the trie is cut at its centroid, below which lies just over half of its weight,
and what lies below the centroid is added to the nodes on the path from the centroid up to
the component's top. The parts are cut in turn, so that even a chain as long as the longest
conversation takes a number of cuts that grows with its logarithm. Large components are cut
by joins; small ones are dealt to tasks, which finish them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.llm.source_mix import WORD
from revtrail.llm.storage import stored
from revtrail.session import join_small

# Components with more nodes than this are cut by joins.
TASK_NODES = 50_000
# Running values are taken within slices of so many turns, then over the slices.
SLICE_TURNS = 10_000
# A parent with more than this share of all nodes as children is joined apart from the others.
LARGE_FAMILY = 1 / 10_000
ROOT = "named_struct('a', 0L, 'b', 0L)"
SHA_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def running(df: DataFrame, values: dict[str, Column], total, add, order: list[str]) -> DataFrame:
    """Add running totals of ``values``, by name, over the turns of each conversation.

    ``df`` has conv_id and slice, which numbers consecutive parts of a conversation, so a very
    long conversation is no group of its own. ``add`` puts two totals together.
    """
    df = df.withColumns({f"_{name}": value for name, value in values.items()})
    own = Window.partitionBy("conv_id", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = df.groupBy("conv_id", "slice").agg(*(total(f"_{name}").alias(f"_{name}") for name in values))
    carried = ends.select("conv_id", "slice", *(total(f"_{name}").over(earlier).alias(f"carried_{name}") for name in values))
    carried = carried.where(F.col(f"carried_{next(iter(values))}").isNotNull())  # conversations in several slices
    out = df.withColumns({name: total(f"_{name}").over(own) for name in values}).join(carried, ["conv_id", "slice"], "left")
    return out.withColumns({name: F.coalesce(add(F.col(name), F.col(f"carried_{name}")), name) for name in values}).drop(
        *(f"{kind}_{name}" for name in values for kind in ("", "carried")))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, pos (from 1), words and two hashes (a, b) of role and text of every turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.xxhash64(role, text).alias("a"),
                                 F.xxhash64(F.lit("b"), text, role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = ["turn", "a", "b"]
    sliced = stored(turns.repartitionByRange("conv_id", *order).withColumn("slice", F.spark_partition_id()), "turns")
    return running(sliced, {"pos": F.lit(1).cast("long")}, F.sum, lambda x, y: x + y, order).select("conv_id", "pos", "a", "b", "words")


def share_openings(turns: DataFrame, donor: Column, n_shared: Column) -> DataFrame:
    """Conversations rebuilt: the first ``n_shared`` turns of the conversation ``donor``, then
    the conversation's own turns after its first ``n_shared``. Columns as in ``turns``."""
    convs = turns.groupBy("conv_id").agg(F.max("pos").alias("n")).withColumns({"donor": donor, "shared": n_shared})
    sizes = convs.select(F.col("conv_id").alias("donor"), F.col("n").alias("given"))
    # an own turn moves up where the donor has fewer turns than wanted
    moved = (convs.join(sizes, "donor", "left").withColumn("up", F.col("shared") - F.least("shared", F.coalesce("given", F.lit(0))))
             .where("up > 0").select("conv_id", "up"))
    own = turns.where(F.col("pos") > n_shared).join(moved, "conv_id", "left").withColumn("pos", F.col("pos") - F.coalesce("up", F.lit(0))).drop("up")
    most = convs.agg(F.max("shared")).first()[0] or 0
    openings = turns.where(F.col("pos") <= most).withColumnRenamed("conv_id", "donor")
    shared = openings.join(convs.where("shared > 0"), "donor").where("pos <= shared").select(*turns.columns)
    return own.select(*turns.columns).union(shared)


def prefixes(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """conv_id, depth, node and parent of every prefix of every conversation.

    A node is named by two hashes over its turns and their positions. Depth 0 is the root,
    which all of ``convs`` share.
    """
    xor = lambda x, y: x.bitwiseXOR(y)
    rows = turns.withColumns({"slice": F.floor(F.col("pos") / SLICE_TURNS), "a": F.xxhash64("a", "b", "pos"), "b": F.xxhash64("pos", "b", "a")})
    rows = running(rows, {"up_a": F.col("a"), "up_b": F.col("b")}, F.bit_xor, xor, ["pos"])
    node = F.struct(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    parent = F.struct(xor(F.col("up_a"), F.col("a")).alias("a"), xor(F.col("up_b"), F.col("b")).alias("b"))
    return rows.select("conv_id", F.col("pos").alias("depth"), node.alias("node"), parent.alias("parent"), "words").union(
        convs.select("conv_id", F.lit(0).cast("long"), F.expr(ROOT), F.when(F.lit(False), F.expr(ROOT)), F.lit(0).cast("long")))


def with_parents(nodes: DataFrame, n_nodes: int) -> DataFrame:
    """Add n_children and parent_conv_id to the nodes.

    Parents of very many nodes, at most 10,000 of them, are broadcast, so that no task gets
    all children of one node.
    """
    families = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = stored(nodes.join(families, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.col("n_children") > max(1000, n_nodes * LARGE_FAMILY)
    few = F.broadcast(parents.where(large).select("parent", F.col("parent_conv_id").alias("_large")))
    found = nodes.join(few, "parent", "left")
    # nodes that have their parent by now are spread by a key that matches none
    found = found.withColumn("_key", F.when(F.col("_large").isNull(), F.col("parent")).otherwise(F.struct(F.col("conv_id").alias("a"), (-F.col("depth")).alias("b"))))
    rest = parents.where(~large).select(F.col("parent").alias("_key"), "parent_conv_id")
    return found.join(rest, "_key", "left").withColumn("parent_conv_id", F.coalesce("_large", "parent_conv_id")).drop("_key", "_large")


def cut_large_parts(nodes: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """Cut components of more than ``most`` nodes at their centroids until none is left.

    ``nodes`` has part (its component), weight (of its subtree within the component), its own
    leaf and saved, and the totals more_leaves and more_saved that cuts below it have added.
    Centroids are left with no part, and their totals are complete.
    """
    while True:
        large = nodes.where("part is not null").groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("whole")).where(F.col("n") > most)
        large = stored(large, "large-parts")
        if large.isEmpty():
            return nodes
        # the nodes with more than half of the weight form a path from the top; the deepest is the centroid
        at = join_small(nodes, large, "part").where("2 * weight > whole").groupBy("part").agg(F.max_by(F.struct("node", "conv_id", "depth", "weight"), "depth").alias("at"))
        at = stored(at.select("part", "at.*"), "centroids")
        # each conversation through a centroid leads on to one child of it, which becomes the top of a part
        onward = join_small(rows.select("conv_id", F.col("node").alias("child"), "parent"),
                            at.select("part", F.col("node").alias("parent"), F.col("depth").alias("cut")), "parent").drop("parent")
        parted = join_small(nodes.join(onward, ["part", "conv_id"], "left"), at.select("part", F.col("node").alias("centroid")), "part", "left")
        new_part = F.when(F.col("node") == F.col("centroid"), None).when(F.col("depth") > F.col("cut"), F.col("child")).otherwise(F.col("part"))
        parted = stored(parted.withColumn("new_part", new_part).drop("child", "cut", "centroid"), "cut-parts")
        # one total for all that lies at and below a centroid, added to every node from there to the top
        below = parted.where("part is not null and not (new_part <=> part)").groupBy("part").agg(F.sum("leaf").alias("leaves_below"), F.sum("saved").alias("saved_below"))
        totals = stored(at.join(below, "part").select("part", "conv_id", F.col("depth").alias("cut"), F.col("weight").alias("gone"), "leaves_below", "saved_below"), "part-totals")
        path = join_small(rows.select("conv_id", "depth", "node"), totals, "conv_id").where("depth <= cut").drop("conv_id", "depth", "cut")
        plus = lambda name, value: F.col(name) + F.coalesce(value, F.lit(0))
        kept = lambda name: F.when(F.col("new_part").isNull(), 0).otherwise(F.col(name))  # a centroid's own values are in its total
        nodes = stored(parted.join(path, ["part", "node"], "left").withColumns({
            "weight": F.col("weight") - F.coalesce("gone", F.lit(0)), "leaf": kept("leaf"), "saved": kept("saved"),
            "more_leaves": plus("more_leaves", "leaves_below"), "more_saved": plus("more_saved", "saved_below"), "part": F.col("new_part")}).select(*nodes.columns), "trie-parts")


def roll_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """Subtree totals within whole components, by centroid decomposition."""
    names = list(zip(nodes["conv_id"].tolist(), nodes["depth"].tolist()))
    row = {name: k for k, name in enumerate(names)}
    above = [row.get((p, depth - 1), -1) for p, (_, depth) in zip(nodes["parent_conv_id"].tolist(), names)]
    weight, leaves, saved = (nodes[c].tolist() for c in ("weight", "leaf", "saved"))
    below: list[list[int]] = [[] for _ in names]
    for k, p in enumerate(above):
        if p >= 0:
            below[p].append(k)
    tops, cuts, is_cut = [k for k, p in enumerate(above) if p < 0], [], [False] * len(names)
    while tops:
        top = at = tops.pop()
        half, deeper = weight[top] / 2, top
        while deeper is not None:
            at = deeper
            deeper = next((k for k in below[at] if not is_cut[k] and weight[k] > half), None)
        is_cut[at] = True
        cuts.append((at, top))
        tops += [k for k in below[at] if not is_cut[k]]
        if at != top:
            tops.append(top)
            step = at
            while step != top:
                step = above[step]
                weight[step] -= weight[at]
    done = [False] * len(names)
    for at, top in reversed(cuts):  # parts come before the component that they were cut from
        for k in below[at]:
            if done[k]:
                leaves[at] += leaves[k]
                saved[at] += saved[k]
        done[at], step = True, at
        while step != top:
            step = above[step]
            leaves[step] += leaves[at]
            saved[step] += saved[at]
    return nodes.assign(leaf=leaves, saved=saved)


def list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, chunk, ids) sorted -> a, b and the SHA-256 of each node's ids, comma-joined."""
    node, digest = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                out += [(*node, digest.hexdigest())] if node else []
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), r)) for r in out], SHA_SCHEMA)
    if node:
        yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}], SHA_SCHEMA)


def ending_conversations(rows: DataFrame) -> DataFrame:
    """node and ends_sha256: a digest of the conversations that end there, ids ascending.

    Ids are joined in ranges of 4,096 first, so a node where very many conversations end
    streams few rows through one task.
    """
    ends = rows.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    chunks = ends.groupBy("node.a", "node.b", F.floor(F.col("conv_id") / 4096).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").mapInArrow(list_digests, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, convs: DataFrame, most: int = TASK_NODES) -> DataFrame:
    """One row for every distinct prefix of the conversations, the empty one included.

    ``turns`` has conv_id, pos (from 1, without gaps), hashes a and b of the turn, and words;
    ``convs`` has each conv_id once, also those without turns. Returns conv_id (the smallest
    conversation that starts with the prefix), depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens (words of
    turns that n conversations share, counted n - 1 times, over the subtree) and ends_sha256
    (digest of the conversations that end there, or of an empty text).
    """
    rows = stored(prefixes(turns, convs), "prefixes")
    sizes = rows.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    weighed = rows.join(sizes, "conv_id").withColumn("left", F.col("turns") - F.col("depth") + 1)
    nodes = stored(weighed.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.sum("left").alias("weight")), "trie")
    n_nodes = nodes.count()
    zero = F.lit(0).cast("long")
    nodes = stored(with_parents(nodes, n_nodes).withColumns({
        "parent_conv_id": F.coalesce("parent_conv_id", zero),  # the root's is never looked up
        "leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words"), "more_leaves": zero, "more_saved": zero,
        "part": F.expr(ROOT)}).drop("parent", "words"), "trie")
    nodes = cut_large_parts(nodes, rows, most)
    small = nodes.where("part is not null")
    task = F.pmod(F.xxhash64("part"), F.lit(n_nodes // most * 4 + 1)).alias("task")
    flat = small.select(task, "node.a", "node.b", *(c for c in nodes.columns if c not in ("node", "part")))
    rolled = flat.groupBy("task").applyInPandas(roll_up, flat.schema)
    rolled = rolled.withColumn("node", F.struct("a", "b")).drop("task", "a", "b").unionByName(nodes.where("part is null").drop("part"))
    return rolled.join(ending_conversations(rows), "node", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", (F.col("leaf") + F.col("more_leaves")).alias("n_leaves"),
        (F.col("saved") + F.col("more_saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
