"""Removal of passages that an earlier document already has, by seed and extend.

Short word sequences are winnowed so that every window of ``min_words`` words
holds a seed chosen by its content alone. Documents meet on equal seeds, each
bringing the windows around its seed; the match is extended to both sides as
far as these windows are equal. Neighbouring windows make up maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import utf8

_SEED_WORDS = 4
_BATCH_WORDS = 1 << 19
#: Bytes of a window's hash that are sent: different windows around one seed agree in them once in 7e16.
_SENT = 7
_P = np.uint64(0x9E3779B97F4A7C15)
_Q = np.uint64(0xC2B2AE3D27D4EB4F)
#: Seeds only bring windows together, so half a hash will do for them, and for telling rows of one id apart. It is the upper
#: half: with zeros on one side only, rows take less room in a shuffle.
_SEEDS = "seed long, doc_id long, row int, place long, windows binary"


def _rolling(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each position on."""
    count = len(words) - n + 1
    value = np.zeros(max(0, count), dtype=np.uint64)
    for i in range(n):
        value = (value + words[i:i + count]) * _P
    value ^= value >> np.uint64(29)
    return value * _Q


def _runs(*changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs in which none of the arrays changes."""
    new = np.ones(len(changes[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in changes])
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(new)))


def _places(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | count.astype(np.int64)


def _seeds(ids: np.ndarray, rows: np.ndarray, words: list[list[bytes]], min_words: int) -> pa.RecordBatch | None:
    """Seeds of a few documents with the windows that chose them.

    Windows that a smaller id of the same batch has too are settled here: they
    are returned without a hash, so a passage that all documents share is sent
    on once for each batch.
    """
    lengths = np.array([len(w) for w in words])
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for doc in words for w in doc], dtype=np.uint64)
    if len(hashes) < min_words:
        return None
    starts = np.cumsum(lengths) - lengths
    doc = np.repeat(np.arange(len(words)), lengths)
    whole = np.flatnonzero(doc[:len(doc) - min_words + 1] == doc[min_words - 1:])
    if not len(whole):
        return None
    doc = doc[whole]
    short = _rolling(hashes, _SEED_WORDS)
    around = np.lib.stride_tricks.sliding_window_view(short, min_words - _SEED_WORDS + 1)
    at = whole + around.argmin(axis=1)[whole]
    window = _rolling(hashes, min_words)[whole]

    _, group = np.unique(window, return_inverse=True)
    first = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, ids[doc])
    settled = first[group] < ids[doc]

    begin, count = _runs(np.where(settled, -1, at), doc, settled)
    done = settled[begin]
    sent = np.where(settled, 0, _SENT)
    offsets = np.append(0, np.cumsum(np.add.reduceat(sent, begin)))
    payload = window[~settled].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SENT].tobytes()
    owner = doc[begin]
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(done, ids[owner], (short[at[begin]] & np.uint64(0xFFFFFFFF << 32)).view(np.int64))), pa.array(ids[owner]), pa.array(rows[owner]),
        pa.array(_places(whole[begin] - starts[owner], np.where(done, count, 0))),
        pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(payload)]),
    ], ["seed", "doc_id", "row", "place", "windows"])


def _all_seeds(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        begin, size, words = 0, 0, []
        for i, text in enumerate(batch.column(2)):
            words.append(text.as_py().split())
            size += len(words[-1])
            if size >= _BATCH_WORDS or i + 1 == len(ids):
                found = _seeds(ids[begin:i + 1], rows[begin:i + 1], words, min_words)
                if found:
                    yield found
                begin, size, words = i + 1, 0, []


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that a smaller id has too, from rows sorted by seed and id.

    Of a seed that goes on in the next batch, each different window is
    remembered with its smallest id.
    """
    open_seed, known, known_ids = None, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        seed, ids, rows, place = (batch.column(i).to_numpy() for i in range(4))
        if not len(seed):
            continue
        size = np.diff(np.frombuffer(batch.column(4).buffers()[1], dtype=np.int32)[batch.column(4).offset:][:len(seed) + 1]) // _SENT
        settled = size == 0
        if settled.any():
            yield pa.RecordBatch.from_arrays([pa.array(ids[settled]), pa.array(rows[settled]), pa.array(place[settled])], ["doc_id", "row", "place"])
        sent = np.frombuffer(b"".join(batch.column(4).to_pylist()), dtype=np.uint8).reshape(-1, _SENT)
        windows = np.pad(sent, ((0, 0), (0, 8 - _SENT))).view("<u8")[:, 0]
        if not len(windows):
            continue
        row = np.repeat(np.arange(len(seed)), size)
        if seed[0] != open_seed:
            known, known_ids = known[:0], known_ids[:0]
        keys, owners = np.concatenate([known, windows]), np.concatenate([known_ids, ids[row]])
        different, first, group = np.unique(keys, return_index=True, return_inverse=True)
        least = owners[first]  # rows are sorted by id within a seed
        repeated = least[group[len(known):]] < ids[row]
        last = np.concatenate([np.full(len(known), seed[0]), seed[row]])[first] == seed[-1]
        open_seed, known, known_ids = seed[-1], different[last], least[last]
        # The windows of a row start one after another.
        begin, count = _runs(row, repeated)
        keep = repeated[begin]
        begin, count = begin[keep], count[keep]
        within = begin - (np.cumsum(size) - size)[row[begin]]
        yield pa.RecordBatch.from_arrays([pa.array(ids[row[begin]]), pa.array(rows[row[begin]]), pa.array(_places((place[row[begin]] >> 32) + within, count))],
                                         ["doc_id", "row", "place"])


def _covered(places: np.ndarray, n: int, min_words: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of the given runs of windows."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, places >> 32, 1)
    np.add.at(change, (places >> 32) + (places & 0xFFFFFFFF) + min_words - 1, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, min_words: int = 13, text: str = "text", doc_id: str = "doc_id",
                   output: str = "repeats") -> DataFrame:
    """Take out of each whole text the passages of ``min_words`` words or more that a smaller id also has.

    Adds a struct with ``kept`` (the other words, joined by one space),
    ``n_words``, ``n_removed`` and ``spans``, the first word and number of words
    of each maximal repeat. Words are compared as they are. Passages are judged
    on the given texts, not on what is left of them. A null text is empty. A
    null id counts as larger than all others, and rows of the same id don't
    remove each other's words. A column named ``output`` is replaced.
    """
    if min_words < _SEED_WORDS:
        raise ValueError(f"min_words must be at least {_SEED_WORDS}")
    ids = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    # Each seed carries what tells its row from others of the same id, which takes room only if there are any.
    alone = docs.groupBy(ids.alias("id")).count().where("count > 1").isEmpty()
    row = F.lit(0) if alone else F.hash(F.col(text))
    seeds = docs.select(ids.alias("id"), row.alias("row"), utf8(text).alias("text")).mapInArrow(
        lambda batches: _all_seeds(batches, min_words), _SEEDS)
    found = seeds.repartition("seed").sortWithinPartitions("seed", "doc_id").mapInArrow(_extended, "doc_id long, row int, place long")
    places = found.groupBy(F.col("doc_id").alias("__id"), F.col("row").alias("__row")).agg(F.collect_list("place").alias("__places"))

    @F.arrow_udf("struct<kept:string,n_words:long,n_removed:long,spans:array<struct<first:long,words:long>>>")
    def removed(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for value, run in zip(texts, runs):
            words = value.as_py().split()
            spans = []
            if run.is_valid:
                covered = _covered(run.values.to_numpy(), len(words), min_words)
                begin, count = _runs(covered)
                spans = [{"first": b, "words": n} for b, n, c in zip(begin.tolist(), count.tolist(), covered[begin]) if c]
                kept = [w for w, c in zip(words, covered.tolist()) if not c]
            else:
                kept = words
            out.append({"kept": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept), "spans": spans})
        return pa.array(out, pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                                        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())])))]))

    joined = docs.withColumns({"__key": ids, "__text": row}).join(places, (F.col("__key") == F.col("__id")) & (F.col("__text") == F.col("__row")), "left")
    return joined.withColumn(output, removed(utf8(text), F.col("__places"))).drop("__key", "__text", "__id", "__row", "__places")
