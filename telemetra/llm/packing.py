"""Packing tokenised documents into sequences of fixed length by bin completion.

Only the number of pieces of each length comes to the driver, at most one row
per possible length. The packing found for these counts is a list of fillings,
each used many times, which is joined back to the pieces by length and rank.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from telemetra.llm.common import stored

#: Words whose ids a worker keeps, about 330 bytes each. When there are more, the first 40% of them stay: frequent words come early.
KEPT_WORDS = 800_000
#: Levels of the packing search whose fillings are kept open.
_OPEN_LEVELS = 32
_MARKS = string.punctuation.replace("'", "")
_encoders: dict = {}


class _WordIds(dict):
    """Ids of words as bytes, found out when a word is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # How the model spells the letters of western languages; they need no normalising but lower case.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "ªµº"]
        self.spelling = {ord(c): spell(c.lower())[0][0] for c in letters}
        self.letters = frozenset(letters)

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            self[word] = ids = array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()
            return ids
        # Letters and the marks after them are never in one token. An apostrophe may make a token with letters.
        core = word.rstrip(_MARKS)
        if not core or not self.letters.issuperset(core):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif len(core) < len(word):
            ids = self[core] + self[word[len(core):]]
        elif core != core.lower():
            ids = self[core.lower()]
        else:
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(core.translate(self.spelling))]).tobytes()
        self[word] = ids
        return ids

    def forget_newest(self, staying: int) -> None:
        """Keep only the first ``staying`` words."""
        first = dict(islice(self.items(), staying))
        self.clear()
        self.update(first)


class WordEncoder:
    """Token ids of whole texts for a lower-casing BPE tokenizer that never joins text across white space.

    Ids are kept per word, as most words of a text have been seen before.
    """

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.seen = _WordIds(Tokenizer.from_file(path))

    def __call__(self, text: str) -> bytes:
        """The ids as unsigned 32-bit little-endian integers."""
        if len(self.seen) > self.kept_words:
            self.seen.forget_newest(self.kept_words * 2 // 5)
        # str.split() also cuts at four control characters, which are text to the tokenizer.
        odd = "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text
        words = text.split(" ") if odd else text.split()
        return b"".join(map(self.seen.__getitem__, words))


def word_encoder(path: str, kept_words: int = KEPT_WORDS) -> WordEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    _encoders[path].kept_words = kept_words
    return _encoders[path]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, separator: int, text: str = "text",
                 doc_id: str = "doc_id", kept_words: int = KEPT_WORDS) -> DataFrame:
    """Tokenise whole texts, end each with the separator id and cut those over ``capacity`` into pieces of that length.

    Returns doc_id, piece (from 0), start, length and ids_crc32. A null text is
    empty and gives one piece with the separator alone. ``tokenizer`` is a file
    that every executor can read.
    """
    end = separator.to_bytes(4, "little")

    @F.arrow_udf("array<struct<length:int,crc:long>>")
    def cut(column: pa.Array) -> pa.Array:
        encode = word_encoder(tokenizer, kept_words)
        offsets, lengths, sums = [0], [], []
        for value in column:
            ids = encode(value.as_py() or "") + end
            for at in range(0, len(ids), 4 * capacity):
                part = ids[at:at + 4 * capacity]
                lengths.append(len(part) // 4)
                sums.append(zlib.crc32(part))
            offsets.append(len(lengths))
        rows = pa.StructArray.from_arrays([pa.array(lengths, pa.int32()), pa.array(sums, pa.int64())], ["length", "crc"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    pieces = docs.select(F.col(doc_id).alias("doc_id"), cut(F.col(text)).alias("pieces"))
    return (pieces.select("doc_id", F.posexplode("pieces").alias("piece", "cut"))
            .select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                    F.col("cut.length").cast("long").alias("length"), F.col("cut.crc").alias("ids_crc32")))


def _fillings(largest: int, lengths: list[int], left: dict[int, int], capacity: int, waste: int) -> Iterator[dict[int, int] | None]:
    """All undominated ways to fill the bin of the largest piece with at most ``waste`` empty places, fullest first.

    A filling is dominated if another piece still fits, or if one of its pieces
    could be swapped for a longer one that is left. None stands for each of these.
    """
    room = capacity - largest
    # Bit s of sums[k] tells whether pieces of the first k lengths can take s places, so that no step leads nowhere.
    sums = [1]
    for length in lengths[:bisect_right(lengths, room)]:
        reached, n, step = sums[-1], min(room // length, left[length] - (length == largest)), 1
        while n > 0:
            reached |= reached << min(step, n) * length & (2 << room) - 1
            n, step = n - step, 2 * step
        sums.append(reached)

    def dominated(empty: int, chosen: dict[int, int]) -> bool:
        return any(left[lengths[k]] > chosen.get(lengths[k], 0) for x in (0, *chosen)
                   for k in range(bisect_right(lengths, x), bisect_right(lengths, x + empty)))

    def grow(places: int, below: int, chosen: dict[int, int]) -> Iterator[dict[int, int]]:
        """Take so many places with pieces of the first ``below`` lengths."""
        if not places:
            yield chosen
            return
        for at in range(min(below, bisect_right(lengths, places)) - 1, -1, -1):
            if not sums[at + 1] >> places & 1:
                return
            length = lengths[at]
            for n in range(min(places // length, left[length] - chosen.get(length, 0)), 0, -1):
                if sums[at] >> places - n * length & 1:
                    yield from grow(places - n * length, at, chosen | {length: n + chosen.get(length, 0)})

    for empty in range(min(waste, room) + 1):
        if sums[-1] >> room - empty & 1:
            for chosen in grow(room - empty, len(sums) - 1, {largest: 1}):
                yield None if dominated(empty, chosen) else chosen


def _greedy(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fill each bin with the largest piece left and then with the best fitting ones."""
    left, lengths, plan = dict(counts), sorted(counts), []
    while lengths:
        chosen, room, top = {}, capacity, len(lengths) - 1
        while top >= 0:
            length = lengths[top]
            n = min(room // length, left[length])
            if n:
                chosen[length] = n
                room -= n * length
            top = min(top, bisect_right(lengths, room)) - 1
        times = min(left[x] // n for x, n in chosen.items())
        plan.append((chosen, times))
        for x, n in chosen.items():
            left[x] -= n * times
            if not left[x]:
                lengths.remove(x)
    return plan


def _complete(counts: dict[int, int], capacity: int, waste: int, nodes: int) -> list[tuple[dict[int, int], int]] | None:
    """Search for a packing that leaves at most ``waste`` places empty, branching on the fillings of the largest piece."""
    left = dict(counts)

    def branches(spare: int) -> Iterator[tuple[dict[int, int], int, int] | None]:
        """Each filling as often as it can be used, and then each of them fewer times."""
        lengths = sorted(x for x, n in left.items() if n)
        for fewer in (False, True):
            for chosen in _fillings(lengths[-1], lengths, left, capacity, spare):
                if chosen is None:
                    yield None
                    continue
                empty = capacity - sum(x * n for x, n in chosen.items())
                times = min(left[x] // n for x, n in chosen.items())
                times = min(times, spare // empty) if empty else times
                if not fewer or times == 1:
                    yield None if fewer else (chosen, times, empty)
                else:
                    yield from ((chosen, n, empty) for n in range(times - 1, 0, -1))

    plan, stack = [], [[branches(waste), waste, 0]]
    while stack and nodes:
        nodes -= 1
        level = stack[-1]
        options, spare, tried = level
        if options is None:
            options = level[0] = islice(branches(spare), tried, None)
        step = next(options, ())
        level[2] += 1
        if step is None:
            continue
        if not step:
            stack.pop()
            if plan:
                chosen, times = plan.pop()
                for x, n in chosen.items():
                    left[x] += n * times
            continue
        chosen, times, empty = step
        plan.append((chosen, times))
        for x, n in chosen.items():
            left[x] -= n * times
        if not any(left.values()):
            return plan
        stack.append([branches(spare - empty * times), spare - empty * times, 0])
        if len(stack) > _OPEN_LEVELS:  # one takes up to 2 MB; it is made anew if the search comes back to it
            stack[-_OPEN_LEVELS - 1][0] = None
    return None


def plan_bins(counts: dict[int, int], capacity: int, nodes: int = 20_000) -> list[tuple[dict[int, int], int]]:
    """Fillings (pieces of each length) and how often each is used, in as few bins as the search finds.

    The best-fit packing is the incumbent. It is the answer if it needs no more
    bins than the pieces' total length; else up to ``nodes`` steps of branch
    and bound look for one with a bin less, and go on from there.
    """
    best = _greedy(counts, capacity)
    total = sum(x * n for x, n in counts.items())
    while (bins := sum(times for _, times in best)) > -(-total // capacity):
        better = _complete(counts, capacity, (bins - 1) * capacity - total, nodes)
        if better is None:
            break
        best = better
    return best


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to stored pieces with doc_id, piece, start, length and ids_crc32.

    Every piece gets a place of its own, pieces that repeat others included,
    and each sequence is filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots, first_rank, first_id = [], dict.fromkeys(counts, 0), 0
    for chosen, times in plan_bins(counts, capacity):
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            slots.append((length, first_rank[length], first_rank[length] + n * times, n, first_id, offset))
            first_rank[length] += n * times
            offset += length * n
        first_id += times
    plan = spark.createDataFrame(slots, "of long, low long, high long, each long, first_id long, first_offset long")

    # Ranks within a length: numbered within parts of it, after the pieces of the parts before.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    dealt = pieces.select(*columns, F.pmod(F.hash("doc_id", "piece"), F.lit(parts)).alias("part"))
    before = (dealt.groupBy("length", "part").count()
              .select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32"))
    ranked = (dealt.withColumn("within", within).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("within") - 1))
    # A filling holds at most sqrt(2 * capacity) lengths, so the plan's size is bounded by ``capacity`` alone.
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    turn = F.col("rank") - F.col("low")
    return placed.select(*columns, (F.col("first_id") + F.floor(turn / F.col("each"))).cast("long").alias("sequence_id"),
                         (F.col("first_offset") + turn % F.col("each") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, separator: int = 1, text: str = "text",
                   doc_id: str = "doc_id", kept_words: int = KEPT_WORDS) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` ids.

    Each Python worker keeps the ids of up to ``kept_words`` words; fewer take
    less memory and more time.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity, separator, text, doc_id, kept_words), "pieces"), capacity)
