"""Near-duplicate detection by SimHash fingerprints of 64 bits.

Fingerprints are cut into blocks such that any two within the allowed distance
agree on two whole blocks. Fingerprints are joined on each pair of blocks and
then compared bit by bit. Where very many different fingerprints agree on two
blocks, they are linked through the fingerprints halfway between them instead,
which finds the same links in rows that grow with their number, not its square.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import stored, utf8
from telemetra.llm.components import components

_BITS = 64
_CHUNK = 1 << 14
#: Beyond so many fingerprints in a block, their pairs outnumber the 65 halfway points of each.
_CROWD = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of UTF-8 text as a signed 64-bit integer.

    A bit is 1 if it is set in over half the hashes of the word shingles,
    repeats included. A text of fewer words is one shingle; none gives 0.
    """
    words = text.lower().split()  # of bytes, so only A-Z change
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:max(0, len(words) - shingle)] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(_BITS, dtype=np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42)
                           for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3, output: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each whole text; null counts as empty, and a column named ``output`` is replaced."""

    @F.arrow_udf("long")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in column], pa.int64())

    return docs.withColumn(output, hashed(utf8(text)))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints in column ``fp`` within ``max_bits`` (0 to 2) of one another.

    Every link is within the distance, and every pair within it is connected
    by links, if not always by one of its own.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    width = _BITS // (max_bits + 2)
    masks = [sum(((1 << (width if k <= max_bits else _BITS - width * k)) - 1) << (width * k) for k in pair)
             for pair in combinations(range(max_bits + 2), 2)]
    signed = [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in masks]
    blocks = prints.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed)))
                           .alias("pair", "block"))
    sizes = blocks.groupBy("pair", "block").agg(F.count("*").alias("size")).where("size > 1")
    shared = blocks.join(sizes, ["pair", "block"]).checkpoint()

    few = shared.where(F.col("size") <= _CROWD)
    left, right = few.alias("left"), few.alias("right")
    near = F.bit_count(F.col("left.fp").bitwiseXOR(F.col("right.fp"))) <= max_bits
    pairs = (left.join(right, (F.col("left.pair") == F.col("right.pair")) & (F.col("left.block") == F.col("right.block"))
                       & (F.col("left.fp") < F.col("right.fp")) & near)
             .select(F.col("left.fp").alias("a"), F.col("right.fp").alias("b")))

    # Two fingerprints are within two bits if one flip, or none, brings each to the same point.
    crowded = shared.where(F.col("size") > _CROWD).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(_BITS)))
    points = crowded.select("fp", F.explode(F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit))).alias("point"))
    met = points.groupBy("point").agg(F.collect_list("fp").alias("fps")).where("size(fps) > 1")  # 65 at most
    if max_bits == 2:
        through = met.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
    else:  # the point itself must be one of them
        through = met.where(F.array_contains("fps", F.col("point"))).select(F.col("point").alias("a"), F.explode("fps").alias("b"))
    return pairs.union(through.where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (long) and component_id, the smallest id of the
    group. Texts without words share fingerprint 0. Ids may repeat; null ids
    are ignored for component_id unless a group has no other.
    """
    rows = stored(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle)
                  .select("doc_id", "fingerprint"), "fingerprints")
    prints = rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(fingerprint_links(prints.select("fp"), max_bits))
    placed = prints.join(roots, prints["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(least, "root").select(F.col("fp").alias("fingerprint"), "component_id").checkpoint()
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
