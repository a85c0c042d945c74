"""The prefix trie of conversations, built from whole sequences.

Equal conversations are first collapsed into one weighted sequence, and those
that a longer one starts with are told apart from the leaves by an anti join.
All figures of the trie are then sums over the prefixes of these sequences, so
no node's conversations are ever brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import stored
from telemetra.operators.joins import dimension_join

#: An end list comes in parts, each with the ids of a range of this width.
_PART_IDS = 1024
_ROOT = bytes(16)


def whole_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One stored row per conversation with the nodes that it passes.

    ``turns`` has conv_id, turn, role and text. Turns go by their number, null
    first, equal numbers in a fixed order; a null role or text is empty.
    ``conversations`` (conv_id) names further ones, which have no turns. Rows
    without a conv_id are left out. Returns conv_id, path (a digest for each
    prefix, from the empty one on) and sizes (bytes of text up to each).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", F.unhex(said).alias("said"), F.octet_length(text).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    @F.arrow_udf("array<binary>")
    def passed(column: pa.Array) -> pa.Array:
        paths = []
        for turns in column.to_pylist():
            path = [_ROOT]
            for said in turns:
                path.append(hashlib.blake2b(path[-1] + said, digest_size=16).digest())
            paths.append(path)
        return pa.array(paths, pa.list_(pa.binary()))

    # The sizes are summed up in Python as well: adding to an array in SQL copies it for each turn.
    @F.arrow_udf("array<long>")
    def summed(column: pa.Array) -> pa.Array:
        sums = []
        for sizes in column.to_pylist():
            total = [0]
            for size in sizes:
                total.append(total[-1] + size)
            sums.append(total)
        return pa.array(sums, pa.list_(pa.int64()))

    return stored(whole.select(F.col("conv_id").cast("long").alias("conv_id"), passed(F.col("said.said")).alias("path"),
                               summed(F.col("said.size")).alias("sizes")), "conversations")


def trie_nodes(whole: DataFrame) -> DataFrame:
    """The nodes of the trie of :func:`whole_sequences`, none if there is no conversation.

    Returns node (a digest), conv_id (the smallest of its conversations),
    depth, parent_conv_id, n_convs, n_children, n_leaves and saved_bytes: what
    storing each text of the subtree once saves.
    """
    end = F.element_at("path", -1)
    sequences = stored(whole.groupBy(end.alias("end")).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("weight"), F.min_by(F.struct("path", "sizes"), "conv_id").alias("way"))
        .select("end", "first", "weight", "way.*", (F.size("way.path") - 1).alias("length")), "sequences")
    nodes = (sequences.select("first", "length", F.posexplode("path").alias("depth", "node")).groupBy("node")
             .agg(F.min("first").alias("conv_id"), F.first("depth").alias("depth"), F.max(F.col("depth") < F.col("length")).alias("inner")))
    nodes = stored(nodes, "nodes")
    leaves = sequences.join(nodes.where("inner").select(F.col("node").alias("end")), "end", "left_anti").select("first", F.lit(1).alias("leaf"))

    # A node counts once, for its smallest conversation. From the first node that a sequence has so, all further ones are its own.
    own = nodes.groupBy(F.col("conv_id").alias("first")).agg(F.min("depth").alias("own"))
    marked = sequences.join(own, "first", "left").join(leaves, "first", "left").withColumn(
        "node", F.when(F.col("own") > 0, F.get("path", F.col("own") - 1)))
    marked = stored(marked, "marked-sequences")
    above = dimension_join(marked, nodes.select("node", F.col("conv_id").alias("above")), "node").drop("node")

    own, depth, length = F.col("own"), F.col("depth"), F.col("length")
    whole_size = F.get("sizes", length)
    below = whole_size - F.get("sizes", F.greatest(depth - 1, F.lit(0)))
    below_own = F.coalesce(whole_size - F.get("sizes", F.greatest(depth - 1, own - 1, F.lit(0))), F.lit(0))
    prefixes = above.select("*", F.posexplode("path").alias("depth", "node")).select(
        "node", "depth", "first", "weight", "leaf", F.when(depth > own, F.col("first")).otherwise(F.col("above")).alias("parent"),
        ((depth < length) & (own <= depth + 1)).alias("child"), (F.col("weight") * below - F.when(own.isNotNull(), below_own).otherwise(0)).alias("saved"))
    return prefixes.groupBy("node").agg(
        F.min("first").alias("conv_id"), F.first("depth").cast("long").alias("depth"), F.min_by("parent", "first").alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"), F.count_if("child").alias("n_children"), F.count("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))


def end_lists(whole: DataFrame) -> DataFrame:
    """The conversations that end at each node, in parts: node, part and conv_ids, both in ascending order."""
    part = F.floor(F.col("conv_id") / _PART_IDS)
    return (whole.groupBy(F.element_at("path", -1).alias("node"), part.alias("part"))
            .agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids")))


def end_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's whole end list, joined by commas: node and ends_sha256 (lower-case hex).

    The parts of a list stream through one hash, so a long list takes time but no memory.
    """
    listed = ends.select("node", "part", F.array_join("conv_ids", ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            nodes, digests = [], []
            for next_node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if next_node != node:
                    if node is not None:
                        nodes.append(node)
                        digests.append(digest.hexdigest())
                    node, digest = next_node, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return listed.repartition("node").sortWithinPartitions("node", "part").mapInArrow(hashed, "node binary, ends_sha256 string")
