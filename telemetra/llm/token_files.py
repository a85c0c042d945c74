"""Token counts of documents in flat files of token ids that have no index.

A file is a run of fixed-width ids in which one id ends each document. Blocks
of it are searched on their own, and what a document has in the blocks before
is added by a prefix scan over the last separator of each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SEGMENT = 1024


def _opened(path: str):
    filesystem, inside = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inside)


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 4, block_tokens: int = 1 << 20) -> DataFrame:
    """The documents of all files directly in ``folder``, whose path must name its file system.

    Returns file, document (from 0 in its file), start (its first id's place)
    and n_tokens without the separator. Ids have ``width`` bytes, low byte
    first. What follows a file's last separator is a document too, unless it is
    empty; an empty file has none. A file whose size isn't a multiple of
    ``width`` is an error.
    """
    if width not in (1, 2, 4, 8):
        raise ValueError("width must be 1, 2, 4 or 8")
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), F.col("length").alias("bytes"))
    whole = F.when(F.col("bytes") % width == 0, F.col("bytes") / width).otherwise(
        F.raise_error(F.concat(F.col("file"), F.lit(" ends within an id")))).cast("long")
    sized = files.select("file", whole.alias("size")).where("size > 0")
    last = F.floor((F.col("size") - 1) / block_tokens)
    blocks = sized.select("file", "size", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    blocks = blocks.repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "file", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * block_tokens
                with _opened(row["file"]) as file:
                    ids = np.frombuffer(file.read_at(min(block_tokens, row["size"] - first) * width, first * width), dtype=f"<u{width}")
                ends = np.flatnonzero(ids == separator) + first
                if first + len(ids) == row["size"] and (not len(ends) or ends[-1] + 1 < row["size"]):
                    ends = np.append(ends, row["size"])  # the file's last document has no separator
                yield pa.RecordBatch.from_arrays([pa.array([row["file"]]), pa.array([row["block"]]), pa.array([ends], pa.list_(pa.int64()))],
                                                 ["file", "block", "ends"])

    found = blocks.mapInArrow(search, "file string, block long, ends array<long>").withColumn("segment", F.floor(F.col("block") / _SEGMENT))
    # Scan the blocks of each segment, and the segments of each file, so that no task holds all blocks of a large file.
    before = Window.partitionBy("file", "segment").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("file", "segment", "block", F.size("ends").cast("long").alias("count"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    earlier = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = (sums.groupBy("file", "segment").agg(F.sum("count").alias("count"), F.max("last").alias("last"))
                .select("file", "segment", F.sum("count").over(earlier).alias("count_before"), F.max("last").over(earlier).alias("last_before")))
    scanned = (sums.withColumns({"n": F.sum("count").over(before), "at": F.max("last").over(before)}).join(segments, ["file", "segment"])
               .select("file", "block", (F.coalesce("n", F.lit(0)) + F.coalesce("count_before", F.lit(0))).alias("documents"),
                       (F.coalesce("at", "last_before", F.lit(-1)) + 1).alias("begin")))
    joined = found.join(scanned, ["file", "block"])
    placed = joined.select("file", "documents", "begin", "ends", F.posexplode("ends").alias("turn", "end"))
    start = F.when(F.col("turn") == 0, F.col("begin")).otherwise(F.element_at("ends", F.greatest("turn", F.lit(1))) + 1)
    return placed.select("file", (F.col("documents") + F.col("turn")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
