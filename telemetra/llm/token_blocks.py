"""Token ids of a corpus in a compressed file format, and back.

A token table is a folder of Parquet files. Each row holds some whole documents
in order: their ids and lengths, and their tokens in blocks that are coded one by
one and carry a checksum. A block can be read without any other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.packing import word_encoder
from telemetra.llm.range_coder import MAX_ID, decode_blocks, encode_blocks
from telemetra.operators.joins import broadcast_if_small

_ROWS = "part int, turn int, doc_ids array<long>, lengths array<long>, n_tokens long, codes array<binary>, sums array<long>"
#: Tokens of a block, and blocks of a row. Blocks half as long take 1% more room, and a quarter less time as more are coded at once.
BLOCK_TOKENS, ROW_BLOCKS = 2048, 4096


def _blocks(ids: np.ndarray) -> np.ndarray:
    """The ids in as many rows as they need, the last filled up with zeros."""
    count = max(1, -(-len(ids) // BLOCK_TOKENS))
    width = -(-len(ids) // count)
    return np.pad(ids, (0, count * width - len(ids))).reshape(count, width)


def _coded(part: int, turn: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), dtype="<u4")
    if ids.max(initial=0) > MAX_ID:
        raise ValueError(f"token ids must be at most {MAX_ID}")
    blocks = _blocks(ids)
    codes = [code for at in range(0, len(blocks), ROW_BLOCKS) for code in encode_blocks(blocks[at:at + ROW_BLOCKS])]
    columns = [[part], [turn], [doc_ids], [[len(t) // 4 for t in texts]], [len(ids)], [codes], [[zlib.crc32(b.tobytes()) for b in blocks]]]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["part", "turn", "doc_ids", "lengths", "n_tokens", "codes", "sums"])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, separator: int = 1, text: str = "text", doc_id: str = "doc_id") -> None:
    """Write the tokens of whole texts, each followed by ``separator``, to a new folder in ascending order of ``doc_id``.

    A null text is empty, and null ids come first. ``tokenizer`` is a file that
    every executor can read.
    """
    end = separator.to_bytes(4, "little")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        turn, size, doc_ids, texts, part = 0, 0, [], [], 0
        for batch in batches:
            for place, next_id, value in zip(batch.column(0), batch.column(1), batch.column(2)):
                part = place.as_py()
                doc_ids.append(next_id.as_py())
                texts.append(encode(value.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS * ROW_BLOCKS:
                    yield _coded(part, turn, doc_ids, texts)
                    turn, size, doc_ids, texts = turn + 1, 0, [], []
        if texts:
            yield _coded(part, turn, doc_ids, texts)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(coded, _ROWS).write.option("compression", "none").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token table: doc_id, start (tokens of all documents before), n_tokens and ids.

    ``ids`` holds unsigned 32-bit integers, low byte first. A damaged block is
    an error.
    """
    table = spark.read.schema(_ROWS).parquet(folder)
    # Add up the rows of each part, and then the parts, so that no task sees all rows.
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("turn")) - F.col("n_tokens")
    starts = table.select("part", "turn", within.alias("within")).join(before, "part").select("part", "turn", (F.col("before") + F.col("within")).alias("start"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, sums, total = row["codes"], row["sums"], row["n_tokens"]
                width = -(-total // len(codes))
                blocks = np.concatenate([decode_blocks(codes[at:at + ROW_BLOCKS], width) for at in range(0, len(codes), ROW_BLOCKS)])
                if [zlib.crc32(b.tobytes()) for b in blocks] != sums:
                    raise ValueError(f"damaged block in row {row['turn']} of part {row['part']} in {folder}")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"] + row["start"]
                offsets = pa.array(np.append(0, ends) * 4, pa.int64())
                ids = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(blocks.astype("<u4").tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["lengths"], pa.int64()), ids.cast(pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    # Few rows with much in them: one at a time is enough for a batch.
    placed = table.select("part", "turn", "doc_ids", "lengths", "n_tokens", "codes", "sums").join(broadcast_if_small(starts)[0], ["part", "turn"])
    return placed.mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")
