"""An adaptive range coder for token ids, many blocks at a time.

Each block is coded on its own, from the same first state. Numpy takes one id
of every block in each step, so a step costs little more for a thousand blocks
than for one.

Three predictions are mixed: the id that last followed the two ids before
(order 2), the one that last followed the id before (order 1), and how often ids
of about this size have come in this block (order 0). Each of them has a weight,
which grows with the chance that it gave to the ids so far. All figures come from
sums, products and quotients, which every machine rounds in the same way.
"""

from __future__ import annotations

import numpy as np

MAX_ID = (1 << 16) - 1
_SLOTS = 1 << 10
_CHANCE_BITS, _SHARE_BITS, _REST_BITS = 16, 15, 11
_SURE = 15
#: How sure a guess is after it was wrong (first half) or right.
_NEXT_SURE = np.array([s >> 1 for s in range(_SURE + 1)] + [min(s + 1, _SURE) for s in range(_SURE + 1)], dtype=np.int32)
#: The least of 2**16 places for an expected id.
_LEAST = 16
_WORD, _LOW_BITS = np.uint64(32), np.uint64(31)
_BELOW = np.uint64((1 << 31) - 1)
#: Words of 32 bits that end a block.
_END_WORDS = 2

# Order 0 counts ids by bucket: those with equal length in bits and equal first five bits.
_IDS = np.arange(MAX_ID + 1)
_SPARE = np.maximum(np.frexp(_IDS.astype(np.float64))[1].astype(np.int64) - 5, 0)
_BUCKET = 16 * _SPARE + (_IDS >> _SPARE)
_BUCKETS = int(_BUCKET[-1]) + 1
_FIRST = np.searchsorted(_BUCKET, np.arange(_BUCKETS))
#: Of 2**11 places in a bucket, those that each of its ids has.
_PLACES = (1 << _REST_BITS) >> _SPARE[_FIRST]


# In all tables below, the cells of all blocks for one context lie side by side: few contexts are frequent, and theirs stay in the processor's cache.


class _Buckets:
    """Order 0: how the buckets share a line of 2**15 places, for each block."""

    def __init__(self, blocks: int):
        self.blocks = blocks
        self.counts = np.full(_BUCKETS * blocks, 0.25, dtype=np.float32)

    def share(self, step: int) -> None:
        """Share the places anew by the counts, now and then: after 0, 8, 16 and 32 ids and then after every 64."""
        if step % 64 and step not in (8, 16, 32):
            return
        sums = self.counts.reshape(_BUCKETS, -1).astype(np.float64)
        for before, here in zip(sums, sums[1:]):  # a bucket of all blocks at a time, as they lie in memory
            here += before
        ends = np.zeros((_BUCKETS + 1, self.blocks), dtype=np.int32)
        ends[1:] = sums * (((1 << _SHARE_BITS) - _BUCKETS) / sums[-1])
        ends += np.arange(_BUCKETS + 1, dtype=np.int32)[:, None]
        ends[-1] = 1 << _SHARE_BITS
        self.ends = ends.ravel()

    def find(self, rows: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The bucket at a place of each block's line."""
        at = rows
        for step in (128, 64, 32, 16, 8, 4, 2, 1):  # what is past the last bucket counts as the end of a line
            at = at + step * self.blocks * (self.ends.take(at + step * self.blocks, mode="clip") <= place)
        return at // self.blocks

    def places(self, rows: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a bucket begins, and how many places each of its ids has, out of 2**26. The bucket is counted."""
        at = bucket * self.blocks + rows
        self.counts[at] += 1
        begin = self.ends[at].astype(np.int64)
        return begin << _REST_BITS, (self.ends[at + self.blocks] - begin) * _PLACES[bucket]


class _Model:
    """Orders 1 and 2 and the weights, for each of some blocks. The first half of most arrays is for order 2, the second for order 1."""

    def __init__(self, blocks: int):
        self.blocks, self.both = blocks, np.arange(2 * blocks)
        self.followers = np.zeros(2 * blocks * _SLOTS, dtype=np.int32)  # 16 times the id, and how often it was right
        self.hits = np.full(2 * blocks * (_SURE + 1), 0.5, dtype=np.float32)
        self.weights = np.full(2 * blocks, 1 / 3, dtype=np.float32)  # the rest is the weight of order 0
        self.bounds = np.zeros(4 * blocks, dtype=np.int64)
        self.bounds[3 * blocks:] = 1 << _CHANCE_BITS
        self.before = self.last = np.zeros(blocks, dtype=np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids that the higher orders expect, and where their places in 2**16 end; what is left is for all other ids."""
        n = self.blocks
        self.slot = np.concatenate([self.last * 40503 + self.before * 30011 >> 3, self.last])
        self.slot &= _SLOTS - 1
        self.slot *= 2 * n
        self.slot += self.both
        entry = self.followers[self.slot]
        self.guess, self.sure = entry >> 4, entry & _SURE
        self.hit = self.sure * (2 * n) + self.both
        self.chance = self.hits[self.hit]
        share = (self.weights * self.chance * ((1 << _CHANCE_BITS) - 4 * _LEAST)).astype(np.int64)
        a, b = self.guess[:n], self.guess[n:]
        first, second = self.bounds[n:2 * n], self.bounds[2 * n:3 * n]
        np.add(share[:n], share[n:], out=second)
        second += 2 * _LEAST
        np.add(share[:n], share[n:] * (a == b), out=first)
        first += _LEAST
        return a, b, first, second

    def learn(self, ids: np.ndarray) -> None:
        """Go on by one id in each block."""
        n = self.blocks
        ids_twice = np.concatenate([ids, ids]).astype(np.int32)
        right = self.guess == ids_twice
        self.hits[self.hit] = self.chance + (right - self.chance) * (1 / 32)
        sure = _NEXT_SURE[self.sure + (_SURE + 1) * right]
        self.followers[self.slot] = np.where(right | (self.sure > 1), self.guess, ids_twice) << 4 | sure
        # An id that an order didn't expect had about the same chance under each of them.
        rest = (1 - self.weights[:n] - self.weights[n:]) * (0.25 + 1 / 64)
        self.weights *= (right - np.float32(1 / 64)) * self.chance + (0.25 + 1 / 64)
        scale = 0.98 / (rest + self.weights[:n] + self.weights[n:])
        self.weights[:n] *= scale
        self.weights[n:] *= scale
        self.weights += 0.02 / 3
        self.before, self.last = self.last, ids


class _Writer:
    """The part of the number line that each block has come to: 63 bits, and one for a carry to the word before."""

    def __init__(self, blocks: int, length: int):
        self.width = 2 * length + _END_WORDS
        self.words = np.zeros(blocks * self.width, dtype=np.uint64)
        self.next = np.arange(blocks) * self.width
        self.low = np.zeros(blocks, dtype=np.uint64)
        self.size = np.full(blocks, (1 << 63) - 1, dtype=np.uint64)

    def narrow(self, rows, begin: np.ndarray, places: np.ndarray, bits: int) -> None:
        """Go on in some places, from ``begin``, out of 2**bits."""
        unit = self.size[rows] >> np.uint64(bits)
        self.low[rows] += unit * begin.view(np.uint64)
        self.size[rows] = unit * places.view(np.uint64)
        short = np.flatnonzero(self.size <= _BELOW)
        self._pass(short)
        self.size[short] <<= _WORD

    def _pass(self, rows: np.ndarray) -> None:
        low, at = self.low[rows], self.next[rows]
        self.words[at] = low >> _LOW_BITS
        self.low[rows] = (low & _BELOW) << _WORD
        self.next[rows] = at + 1

    def finish(self) -> list[bytes]:
        rows = np.arange(len(self.low))
        for _ in range(_END_WORDS):
            self._pass(rows)
        used = self.next - rows * self.width
        words = self.words.reshape(len(rows), self.width)[:, :used.max()]
        while (carry := words >> _WORD).any():
            words &= np.uint64(0xFFFFFFFF)
            words[:, :-1] += carry[:, 1:]
        return [row[:n].astype("<u4").tobytes() for row, n in zip(words, used.tolist())]


class _Reader:
    """What a code lies above the writer's ``low``, with one bit more than ``size`` has."""

    def __init__(self, codes: list[bytes]):
        width = max(_END_WORDS, *(len(c) // 4 for c in codes))
        self.words = np.zeros((len(codes), width), dtype=np.uint64)
        for row, code in zip(self.words, codes):
            row[:len(code) // 4] = np.frombuffer(code, dtype="<u4", count=len(code) // 4)
        self.code = self.words[:, 0] << _WORD | self.words[:, 1]
        self.words, self.next = self.words.ravel(), np.arange(len(codes)) * width + _END_WORDS
        self.size = np.full(len(codes), (1 << 63) - 1, dtype=np.uint64)

    def place(self, rows, bits: int) -> np.ndarray:
        """The place out of 2**bits in which the code lies; a damaged code may name none, and gets the last one."""
        found = self.code[rows] // (self.size[rows] >> np.uint64(bits)) >> np.uint64(1)
        return np.minimum(found, np.uint64((1 << bits) - 1)).view(np.int64)

    def narrow(self, rows, begin: np.ndarray, places: np.ndarray, bits: int) -> None:
        unit = self.size[rows] >> np.uint64(bits)
        self.code[rows] -= unit * begin.view(np.uint64) << np.uint64(1)
        self.size[rows] = unit * places.view(np.uint64)
        short = np.flatnonzero(self.size <= _BELOW)
        at = self.next[short]
        self.code[short] = self.code[short] << _WORD | self.words.take(at, mode="clip")
        self.next[short] = at + 1
        self.size[short] <<= _WORD


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code each row of ``ids``, unsigned integers up to ``MAX_ID``, on its own."""
    blocks, length = ids.shape
    line, model, buckets, every = _Writer(blocks, length), _Model(blocks), _Buckets(blocks), np.arange(blocks)
    for step, now in enumerate(np.ascontiguousarray(ids.T)):
        now = now.astype(np.int64)
        buckets.share(step)
        a, b, _, _ = model.predict()
        not_a = now != a
        other = not_a & (now != b)
        at = (not_a.astype(np.int64) + other) * blocks + every
        begin = model.bounds[at]
        line.narrow(slice(None), begin, model.bounds[at + blocks] - begin, _CHANCE_BITS)
        rows = np.flatnonzero(other)
        bucket = _BUCKET[now[rows]]
        begin, places = buckets.places(rows, bucket)
        line.narrow(rows, begin + (now[rows] - _FIRST[bucket]) * places, places, _SHARE_BITS + _REST_BITS)
        model.learn(now)
    return line.finish()


def decode_blocks(codes: list[bytes], length: int) -> np.ndarray:
    """The ids of blocks that :func:`encode_blocks` has coded, ``length`` each. A damaged code gives other ids."""
    blocks = len(codes)
    line, model, buckets, every = _Reader(codes), _Model(blocks), _Buckets(blocks), np.arange(blocks)
    out = np.zeros((length, blocks), dtype=np.uint32)
    for step in range(length):
        buckets.share(step)
        _, _, first, second = model.predict()
        place = line.place(slice(None), _CHANCE_BITS)
        other = place >= second
        at = ((place >= first).astype(np.int64) + other) * blocks + every
        begin = model.bounds[at]
        line.narrow(slice(None), begin, model.bounds[at + blocks] - begin, _CHANCE_BITS)
        now = model.guess.take(at, mode="clip").astype(np.int64)
        rows = np.flatnonzero(other)
        place = line.place(rows, _SHARE_BITS + _REST_BITS)
        bucket = buckets.find(rows, place >> _REST_BITS)
        begin, places = buckets.places(rows, bucket)
        rest = (place - begin) // places
        line.narrow(rows, begin + rest * places, places, _SHARE_BITS + _REST_BITS)
        now[rows] = _FIRST[bucket] + rest
        model.learn(now)
        out[step] = now
    return np.ascontiguousarray(out.T)
