"""The tree of turns that conversations begin with in common.

A node is a distinct sequence of first turns, and the conversations that start
with it are its members. An engine that keeps the state of a prefix computes
each node once, not once for each member; the tree says what that saves.

Conversations are laid out in blocks of a few turns, one column per turn. One
``ROLLUP`` over these columns aggregates all prefixes that end in a block, and
``grouping_id`` tells their lengths. A long conversation has several blocks;
each is keyed by the node at which the block before it ends. No step loops over
turns, so long conversations cost no further rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.running import in_pieces, running_sums, running_xors
from shoplytics.llm.storage import stored

WIDTH = 4  # turns of a block
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
IDS_TOGETHER = 1000


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A stored table with a row for each conversation and ``WIDTH`` turns: what the other functions here work on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; more columns are
    ignored. Turns are ordered by ``turn``, null first, and equal numbers by
    hashes of role and text. A null role or text is an empty one. Rows without
    ``conv_id`` are left out; repeated rows are repeated turns. ``conversations``
    may name ids (``conv_id``) of conversations that perhaps have no turns.

    A turn's id is made of two 64-bit hashes of its place, role and text. A
    node's key is the exclusive or of its turns' ids.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").isNotNull().cast("int").alias("kind"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), text, role).alias("y"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.lit(1).cast("long").alias("one"),
    )
    if conversations is not None:  # a row that is no turn, before all turns
        start = {f.name: F.lit(-1 if f.name == "kind" else 0).cast(f.dataType).alias(f.name) for f in hashed.schema}
        hashed = hashed.union(conversations.select(F.col("conv_id").cast("long"), *[c for n, c in start.items() if n != "conv_id"]))
    by = ["conv_id"], ["kind", "turn", "x", "y"]
    placed = running_sums(in_pieces(stored(hashed.where("conv_id is not null"), "turns"), *by), *by, {"place": "one", "upto": "bytes"})
    ids = {"x": F.when(F.col("one") == 1, F.xxhash64("place", "x", "y")).otherwise(0), "y": F.when(F.col("one") == 1, F.xxhash64("y", "x", "place")).otherwise(0)}
    keyed = running_xors(placed.withColumns(ids), ["conv_id"], ["kind", "place"], {"end_x": "x", "end_y": "y"})

    at = (F.col("place") - 1) % WIDTH
    last = F.max_by(F.struct("end_x", "end_y", F.col("upto").alias("end_bytes")), "place")
    first = F.min_by(F.struct((F.col("end_x").bitwiseXOR(F.col("x"))).alias("above_x"), (F.col("end_y").bitwiseXOR(F.col("y"))).alias("above_y"), (F.col("upto") - F.col("bytes")).alias("bytes_before")), "place")
    blocks = keyed.groupBy("conv_id", F.expr(f"(place - 1) div {WIDTH}").alias("block")).agg(
        *[F.max(F.when(at == i, F.struct("x", "y", "bytes"))).alias(t) for i, t in enumerate(TURNS)], first.alias("first"), last.alias("last")
    )
    return stored(blocks.select("conv_id", "block", *TURNS, "first.*", "last.*"), "conversation-blocks")


def _rolled_up(blocks: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` of each node's members, with the node's key, depth, last turn and the bytes before that turn."""
    spans = f"GROUP BY above_x, above_y, block, bytes_before, ROLLUP({', '.join(TURNS)})"
    rolled = blocks.sparkSession.sql(
        f"SELECT above_x, above_y, block, bytes_before, {', '.join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {aggregates} FROM {{blocks}} {spans}",
        blocks=blocks,
    )
    last = F.element_at(F.array(*TURNS), F.greatest("level", F.lit(1)))
    # At level 0 stands the block's own root, a node of the block before it, except for that of the whole tree.
    nodes = rolled.withColumn("last", F.when(F.col("level") > 0, last)).where("if(level = 0, block = 0, last is not null)")
    key = {p: F.expr(" ^ ".join([f"above_{p}", *[f"coalesce({t}.{p}, 0)" for t in TURNS]])) for p in "xy"}
    upto = F.expr(" + ".join(["bytes_before", *[f"coalesce({t}.bytes, 0)" for t in TURNS]]))
    return nodes.withColumns({**key, "depth": F.col("block") * WIDTH + F.col("level"), "bytes": F.coalesce("last.bytes", F.lit(0))}).withColumn(
        "path_bytes", upto - F.col("bytes")
    )


def prefix_tree(blocks: DataFrame) -> DataFrame:
    """One row for each node of the tree of ``conversation_blocks``; no rows if there are no conversations.

    ``conv_id`` is the node's smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` does so for the node above (null for the root, which has
    depth 0 and all conversations). ``n_convs`` counts members, ``n_children``
    nodes right below and ``n_leaves`` childless nodes of the subtree, the node
    included. ``saved_bytes`` is the text that need not be read again if each
    node of the subtree is read once instead of once per member. ``x`` and ``y``
    are the node's key.

    Sums over subtrees are sums over members: each node belongs to its smallest
    member, so the nodes of a subtree are those that its members own, except
    for the ones above it on the smallest member's path.
    """
    nodes = _rolled_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id")
    nodes = stored(
        nodes.select(
            "x", "y", "depth", "conv_id", "n_convs", "bytes", "path_bytes",
            F.col("x").bitwiseXOR(F.coalesce("last.x", F.lit(0))).alias("up_x"),
            F.col("y").bitwiseXOR(F.coalesce("last.y", F.lit(0))).alias("up_y"),
        ),
        "nodes",
    )
    children = nodes.where("depth > 0").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(children, ["x", "y"], "left").join(parents, ["up_x", "up_y"])
    linked = stored(
        linked.select(*nodes.columns[:7], F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), F.coalesce("n_children", F.lit(0)).alias("n_children")),
        "linked-nodes",
    )

    # For each conversation its bytes, and of the nodes that it owns the bytes, the leaves and where they begin.
    nothing = F.lit(0).cast("long")
    length = blocks.select("conv_id", F.col("end_bytes").alias("total"), nothing.alias("owned"), nothing.alias("leaves"), F.lit(None).cast("long").alias("owns_from"))
    own = linked.select("conv_id", nothing, F.col("bytes"), (F.col("n_children") == 0).cast("long"), "path_bytes")
    members = length.union(own).groupBy("conv_id").agg(F.max("total").alias("total"), F.sum("owned").alias("owned"), F.sum("leaves").alias("leaves"), F.min("owns_from").alias("owns_from"))
    sums = "sum(total) AS total, sum(owned) AS owned, sum(leaves) AS n_leaves, min(struct(conv_id, owns_from)).owns_from AS owns_from"
    summed = _rolled_up(blocks.join(stored(members, "members"), "conv_id"), sums).select("x", "y", "total", "owned", "n_leaves", "owns_from")
    read = F.col("total") - F.col("n_convs") * F.col("path_bytes")
    needed = F.col("owned") - (F.col("path_bytes") - F.col("owns_from"))
    return linked.join(summed, ["x", "y"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (read - needed).alias("saved_bytes"), "x", "y"
    )


def ending_conversations(blocks: DataFrame) -> DataFrame:
    """``conv_id`` with the key (``x``, ``y``) of the node at which the conversation ends."""
    last = F.max_by(F.struct(F.col("end_x").alias("x"), F.col("end_y").alias("y")), "block")
    return blocks.groupBy("conv_id").agg(last.alias("end")).select("conv_id", "end.*")


def digests_of_endings(endings: DataFrame) -> DataFrame:
    """``ends_sha256`` for each node at which conversations end: the digest of their ids, ascending and joined by commas.

    Ids are joined a thousand at a time, and a task reads these texts in order.
    So a node at which very many conversations end needs no more memory than
    another one; the digest itself can only be taken in one go.
    """
    texts = endings.groupBy("x", "y", F.expr(f"conv_id div {IDS_TOGETHER}").alias("thousand")).agg(
        F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(batch["x"].tolist(), batch["y"].tolist(), batch["ids"]):
                if (x, y) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["x", "y", "ends_sha256"])

    ordered = texts.repartition("x", "y").sortWithinPartitions("x", "y", "thousand")
    return ordered.mapInPandas(digests, "x long, y long, ends_sha256 string")
