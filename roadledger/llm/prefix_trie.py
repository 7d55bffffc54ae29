"""Conversations that begin alike, as a trie of their turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import settled, with_total_before
from roadledger.operators.joins import checked_broadcast

# Nodes of a part of the trie that one task sums up by itself.
PART_NODES = 10_000
# Turns of a conversation that one task scans in order, and conversations listed together.
TURNS_TOGETHER, IDS_TOGETHER = 4_096, 1_000
# Turns that a conversation can take over, by the hash of its id, and how many conversations follow each one that lends them.
BORROWED, FAMILY = 6, 100


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn's place (from 0) in its conversation, a 128-bit hash of its role and text, and its length: ``conv_id``, ``before``, ``said``, ``chars``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)).alias("said"),
                                 F.char_length(text).cast("long").alias("chars"), F.lit(1).alias("one"))
    return with_total_before(turns, "one", ["turn", "said"], "conv_id").select("conv_id", "before", "said", "chars")


def rebuilt(turns: DataFrame) -> DataFrame:
    """Let conversations begin with the first turns of the one that leads their hundred: ``conv_id``, ``depth`` (from 1), ``said``, ``chars``.

    How many turns are taken over, none to five, follows from the id. They replace as many of the conversation's own.
    """
    wanted = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % BORROWED).alias("wanted")
    leader = (F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))).alias("leader")
    lent = settled(turns.where((F.pmod("conv_id", F.lit(FAMILY)) == 0) & (F.col("before") < BORROWED - 1)).withColumnRenamed("conv_id", "leader"))
    borrowed = (turns.select("conv_id").distinct().select("conv_id", leader, wanted).join(lent, "leader").where("before < wanted")
                .select("conv_id", (F.col("before") + 1).alias("depth"), "said", "chars"))
    lengths = lent.groupBy("leader").agg(F.count("*").alias("available"))
    own = turns.select("*", leader, wanted).where("before >= wanted").join(lengths, "leader", "left")
    depth = F.col("before") - F.col("wanted") + F.least("wanted", F.coalesce("available", F.lit(0))) + 1
    return borrowed.unionByName(own.select("conv_id", depth.alias("depth"), "said", "chars"))


def with_prefixes(turns: DataFrame) -> DataFrame:
    """Add ``node``, which stands for all turns up to this one, and ``parent``, the same without this one.

    Each turn is hashed with its place, and a prefix is the exclusive or of its
    turns. So a long conversation can be scanned in pieces, by many tasks.
    """
    halves = {"a": F.xxhash64("depth", "said"), "b": F.xxhash64("said", "depth")}
    hashed = turns.select("conv_id", "depth", "chars", F.floor(F.col("depth") / TURNS_TOGETHER).alias("piece"), *[h.alias(c) for c, h in halves.items()])
    pieces = hashed.groupBy("conv_id", "piece").agg(*[F.bit_xor(c).alias(f"{c}_piece") for c in halves])
    ahead = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("conv_id", "piece", *[F.bit_xor(f"{c}_piece").over(ahead).alias(f"{c}_start") for c in halves]).where("piece > 0")
    inside = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hashed.select("*", *[F.bit_xor(c).over(inside).alias(f"{c}_inside") for c in halves]).join(starts, ["conv_id", "piece"], "left")
    whole = {c: F.col(f"{c}_inside").bitwiseXOR(F.coalesce(f"{c}_start", F.lit(0))) for c in halves}
    return running.select("conv_id", "depth", "chars", F.struct(*[w.alias(c) for c, w in whole.items()]).alias("node"),
                          F.struct(*[w.bitwiseXOR(F.col(c)).alias(c) for c, w in whole.items()]).alias("parent"))


def subtree_sums(nodes: DataFrame, paths: DataFrame, part_nodes: int = PART_NODES) -> DataFrame:
    """Add to each node the sums of ``leaves`` and ``saved`` over all that is below it, itself included.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``conv_id``, ``weight`` and the two
    values. ``weight`` is any positive value already summed over subtrees. ``paths``
    has the ``node`` at each ``depth`` of the conversations that stand for a node.

    The trie is cut at centroids: the deepest node with at least half of a part's
    weight. Those that have half of it are just the path from the top to the
    centroid. What the centroid and the nodes below it sum up to is added along
    that path; then the centroid, each subtree below it and the rest are parts of
    their own. Every cut halves the weight, however deep or hot a branch is. Parts
    that a task can hold are summed there, from the deepest node up.
    """
    sums = ["leaves", "saved"]
    parts = settled(nodes.withColumns({"top": F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")),
                                       **{f"{c}_below": F.lit(0).cast("long") for c in sums}}))
    done = None
    while True:
        tops = checked_broadcast(parts.groupBy("top").agg(F.count("*").alias("size"), F.max("weight").alias("most")).where(F.col("size") > part_nodes))
        small = parts.join(tops, "top", "left_anti")
        done = small if done is None else done.unionByName(small)
        if tops.isEmpty():
            return summed_parts(done, sums, part_nodes)
        large = parts.join(tops, "top").withColumn("on_path", 2 * F.col("weight") >= F.col("most"))
        centers = checked_broadcast(large.where("on_path").groupBy("top").agg(F.max(F.struct("depth", "node", "weight")).alias("center")))
        held = large.join(centers, "top")
        steps = paths.select(F.col("conv_id"), (F.col("depth") - 1).alias("center_depth"), F.col("node").alias("branch"), F.col("parent").alias("branch_parent"))
        below = (held.where("depth > center.depth").withColumn("center_depth", F.col("center.depth")).join(steps, ["conv_id", "center_depth"])
                 .where("branch_parent = center.node").select("node", "branch"))
        cut = settled(held.join(below, "node", "left"))
        under = checked_broadcast(cut.where("branch IS NOT NULL OR node = center.node").groupBy("top").agg(*[F.sum(c).alias(f"{c}_under") for c in sums]))
        is_center = F.col("node") == F.col("center.node")
        above = F.col("on_path") & ~is_center
        own = {c: F.when(is_center, F.col(c)).otherwise(0) for c in sums}
        moved = cut.join(under, "top").withColumns(
            {f"{c}_below": F.col(f"{c}_below") + F.when(F.col("on_path"), F.col(f"{c}_under") - own[c]).otherwise(0) for c in sums}
            | {"weight": F.when(above, F.col("weight") - F.col("center.weight")).otherwise(F.col("weight")),
               "top": F.when(is_center, F.col("node")).otherwise(F.coalesce("branch", "top"))})
        # A centroid at the top leaves no rest, so its own part may keep the name.
        parts = settled(moved.select(*parts.columns))


def summed_parts(parts: DataFrame, sums: list[str], part_nodes: int) -> DataFrame:
    """Sum up parts that each fit into a task, many of them at a time."""
    groups = max(1, -(-parts.count() // part_nodes))

    def climb(table: pa.Table) -> pa.Table:
        keys = {c: list(zip(*(table[c].combine_chunks().field(i).to_pylist() for i in (0, 1)), strict=True)) for c in ("node", "parent", "top")}
        place = dict(zip(keys["node"], range(len(table)), strict=True))
        values = [table[c].to_pylist() for c in sums]
        depths = table["depth"].to_pylist()
        for i in sorted(range(len(table)), key=depths.__getitem__, reverse=True):
            if keys["node"][i] != keys["top"][i]:
                for value in values:
                    value[place[keys["parent"][i]]] += value[i]
        for c, value in zip(sums, values, strict=True):
            table = table.set_column(table.schema.get_field_index(c), c, pa.array(value, pa.int64()))
        return table

    whole = parts.groupBy(F.pmod(F.xxhash64("top"), F.lit(groups)).alias("group")).applyInArrow(climb, parts.schema)
    return whole.withColumns({c: F.col(c) + F.col(f"{c}_below") for c in sums})


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids in ``ends`` (``conv_id``, ``node``), in order and joined by commas, for each node: ``a``, ``b``, ``digest``.

    The digest is taken in pieces as the sorted ids pass, so no node's ids are ever held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            finished = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == current:
                    sha.update(b",")
                else:
                    finished += [(*current, sha.hexdigest())] if current else []
                    current, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield rows(finished)
        yield rows([(*current, sha.hexdigest())] if current else [])

    def rows(finished: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip("ab", f)) | {"digest": f[2]} for f in finished], pa.schema({"a": pa.int64(), "b": pa.int64(), "digest": pa.string()}))

    first = F.col("conv_id") - F.pmod("conv_id", F.lit(IDS_TOGETHER))
    pieces = ends.groupBy("node.a", "node.b", first.alias("first")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, digest string")


def prefix_trie(conversations: DataFrame, part_nodes: int = PART_NODES) -> DataFrame:
    """The trie of all conversations, one row per distinct sequence of first turns.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of
    turns, ``parent_conv_id`` that of the sequence one turn shorter (NULL at the
    root), ``n_convs`` how many conversations begin so and ``n_children`` how many
    different turns follow. Over everything below a node, itself included,
    ``n_leaves`` counts the sequences that nobody continued, and ``saved_tokens``
    the characters not to be read again if shared beginnings are read once.
    ``ends_sha256`` is a digest of the ids of the conversations that end there.

    Conversations first take over the beginning of the one that leads their
    hundred (see :func:`rebuilt`). Turns are in order of ``turn``, NULL first, equal
    ones by their content; NULL role or text counts as empty. Without conversations
    the trie is empty.
    """
    turns = numbered_turns(conversations)
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    begins = turns.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"), root.alias("node"),
                                                       F.when(F.lit(False), root).alias("parent"))
    paths = settled(with_prefixes(rebuilt(turns)).unionByName(begins))
    ends = settled(paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", F.col("end.depth").alias("length"), F.col("end.node").alias("node")))
    members = paths.join(ends.select("conv_id", "length"), "conv_id")
    nodes = settled(members.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("chars").alias("chars"),
                                                F.count("*").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight")))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    valued = nodes.join(children, "node", "left").fillna(0, ["n_children"]).select(
        "node", "parent", "depth", "conv_id", "weight", "n_convs", "n_children", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    summed = subtree_sums(valued, paths, part_nodes)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digests = id_digests(ends).select(F.struct("a", "b").alias("node"), "digest")
    return (summed.join(parents, "parent", "left").join(digests, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
