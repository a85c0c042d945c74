"""Periodic runs in texts, found by catching squares as words are appended.

For each power of two there is a catcher over the blocks of that many words
that are complete. A new word ends a stretch as long as a block, and exactly
one complete block lies one to two lengths before it; the catcher compares the
two. If they are equal, the words around them are compared in both directions,
which gives the square and the run that it belongs to. Each comparison looks at
earlier words alone. They don't depend on one another, so numpy makes those of
a catcher for all words of a batch of texts at once.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import utf8

_P, _Q = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BATCH_WORDS = 1 << 17


def _stretches(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, a hash of that many words from each position on."""
    levels = [words]
    while 2 << len(levels) - 1 <= longest:
        half, size = levels[-1], 1 << len(levels) - 1
        value = (half[:-size] * _P + half[size:]) * _Q if len(half) > size else half[:0]
        levels.append(value ^ value >> np.uint64(31))
    return levels


def _equal_words(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, backwards: bool) -> np.ndarray:
    """How many words from two places on, or before them, are equal."""
    n = np.zeros(len(left), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        value, size = levels[level], 1 << level
        a, b = (left - n - size, right - n - size) if backwards else (left + n, right + n)
        inside = (a >= 0) & (b < len(value))
        same = np.zeros(len(n), dtype=bool)
        same[inside] = value[a[inside]] == value[b[inside]]
        n += size * same
    return n


def catch_runs(words: np.ndarray, longest: int, least_periods: int = 4, least_words: int = 6) -> np.ndarray:
    """Rows of start, length and smallest period of all maximal runs, by start and period.

    ``words`` holds hashes of the words of texts of at most ``longest`` words;
    a hash that occurs nowhere else stands after each text. A run repeats its
    first words at least ``least_periods`` (two or more) times and has
    ``least_words`` or more.
    """
    levels = _stretches(words, max(1, longest))
    found = [np.zeros((0, 3), dtype=np.int64)]
    reach = np.zeros(len(words), dtype=np.int64)  # the end of the farthest run that starts here or before
    for value, size in zip(levels, (1 << level for level in range(len(levels)))):
        blocks = len(value) // size - 1
        if size * least_periods > longest or blocks < 1:
            break
        caught = value[:blocks * size:size, None] == value[size:(blocks + 1) * size].reshape(blocks, size)
        tail = value[(blocks + 1) * size:]  # what follows the last block by less than two lengths
        block, further = np.nonzero(caught)
        rest = np.flatnonzero(tail == value[blocks * size]) if len(tail) else np.zeros(0, dtype=np.int64)
        at, period = np.concatenate([block, np.full(len(rest), blocks)]) * size, np.concatenate([further, rest]) + size
        # A shorter period already accounts for a square that lies within its run.
        new = reach[at] < at + period + size
        at, period = at[new], period[new]
        if not len(at):
            continue
        start = at - _equal_words(levels, at, at + period, backwards=True)
        end = at + period + _equal_words(levels, at, at + period, backwards=False)
        long = end - start >= np.maximum(least_periods * period, least_words)
        if long.any():
            runs = np.unique(np.stack([start, end - start, period], axis=1)[long], axis=0)
            found.append(runs)
            np.maximum.at(reach, runs[:, 0], runs[:, 0] + runs[:, 1])
            reach = np.maximum.accumulate(reach)
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, and its words without those that only repeat a run's first ones."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    # hash() differs between processes, but only equality within this batch counts.
    hashes = np.fromiter(map(hash, chain.from_iterable((*t, (i,)) for i, t in enumerate(texts))), dtype=np.int64, count=int(lengths.sum()) + len(texts))
    runs = catch_runs(hashes.view(np.uint64), int(lengths.max(initial=0)))
    starts = np.cumsum(lengths + 1) - lengths - 1
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(hashes)))
    runs_of, kept = [], []
    for i, words in enumerate(texts):
        own = runs[bounds[i]:bounds[i + 1]] - (starts[i], 0, 0)
        if len(own):
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [w for w, n in zip(words, np.cumsum(change).tolist()) if not n]
        runs_of.append(own)
        kept.append(b" ".join(words))
    return runs_of, kept


def collapse_runs(docs: DataFrame, text: str = "text", output: str = "periodic") -> DataFrame:
    """Find stretches of each whole text that repeat some words four times or more.

    Adds a struct with ``runs`` (start, length and period in words, by start
    and period) and ``collapsed``: the words joined by one space, of each run
    only the first period. A run has six words or more, its smallest period,
    and no neighbour that would go on with it. A null text is empty; a column
    named ``output`` is replaced.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def found(column: pa.Array) -> pa.Array:
        runs, kept, group, size = [], [], [], 0
        for i, value in enumerate(column):
            group.append(value.as_py().split())
            size += len(group[-1])
            if size >= _BATCH_WORDS or i + 1 == len(column):
                for out, part in zip((runs, kept), _collapsed(group)):
                    out.extend(part)
                group, size = [], 0
        flat = np.concatenate(runs) if runs else np.zeros((0, 3), dtype=np.int64)
        rows = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(run))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), rows)
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.string())], ["runs", "collapsed"])

    return docs.withColumn(output, found(utf8(text)))
