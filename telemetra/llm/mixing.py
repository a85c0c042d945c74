"""Mixing overlapping sources to target weights by min-cost flow.

Documents are summed up by the set of sources that hold them. A flow network
then routes the words of each such pattern to the sources' quotas; each further
pass over a pattern costs more than the one before, so repetition is spread
evenly and used only where a quota needs it. The flow says how many words of a
pattern to take, and whole documents are picked for it in a seeded order.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents are ordered by a seeded rank of 36 bits, which is searched 12 bits at a time.
_RANKS = 1 << 36
_STEPS = (1 << 24, 1 << 12, 1)
_CLOSING_PICKS = 4
#: Documents that may change places at the end: the shortest of each remainder of their size.
_REMAINDERS = 64


def share_out(sizes: dict, weights: dict, total: float, max_passes: int = 2) -> dict:
    """Split ``total`` over the sources by weight, none above ``max_passes`` times its size.

    What a full source can't take is shared again by weight among the others.
    """
    target = {s: 0.0 for s in sizes}
    open_sources = {s for s in sizes if weights[s] > 0}
    left = float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= max_passes * sizes[s]}
        if not full:
            return target | {s: unit * weights[s] for s in open_sources}
        for s in full:
            target[s] = float(max_passes * sizes[s])
            left -= target[s]
        open_sources -= full
    return target


def _cheapest_flow(arcs: list[tuple], source, sink) -> list[int]:
    """The flow on each arc (from, to, capacity, cost) that carries the most at the least cost."""
    ends, room, cost, at = [], [], [], {}
    for a, b, capacity, price in arcs:
        for x, y, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            at.setdefault(x, []).append(len(ends))
            ends.append(y)
            room.append(r)
            cost.append(c)
    while True:
        dist, via, queue = {source: 0}, {}, deque([source])
        while queue:
            x = queue.popleft()
            for e in at.get(x, ()):
                if room[e] > 0 and dist[x] + cost[e] < dist.get(ends[e], float("inf")):
                    dist[ends[e]], via[ends[e]] = dist[x] + cost[e], e
                    queue.append(ends[e])
        if sink not in dist:
            return [room[2 * i + 1] for i in range(len(arcs))]
        path, x = [], sink
        while x != source:
            path.append(via[x])
            x = ends[via[x] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount


def route(patterns: dict[tuple, int], quotas: dict, max_passes: int) -> dict[tuple, int]:
    """Words to take of each pattern (a tuple of sources, with its words) so that the sources' quotas are filled."""
    arcs, passes = [], []
    for pattern, size in patterns.items():
        for turn in range(max_passes):
            passes.append(pattern)
            arcs.append((("start",), ("pattern", pattern), size, turn * turn))
    arcs += [(("pattern", p), ("source", s), size * max_passes, 0) for p, size in patterns.items() for s in p]
    arcs += [(("source", s), ("end",), int(round(q)), 0) for s, q in quotas.items()]
    taken = dict.fromkeys(patterns, 0)
    for pattern, amount in zip(passes, _cheapest_flow(arcs, ("start",), ("end",))):
        taken[pattern] += amount
    return taken


def _by_pattern(pattern: Column, values: dict[tuple, Column], default: Column) -> Column:
    """For each row the value of its pattern."""
    if not values:
        return default
    keys = F.array(*(F.array(*map(F.lit, p)).cast("array<string>") for p in values))
    return F.coalesce(F.try_element_at(F.map_from_arrays(keys, F.array(*values.values())), pattern), default)


def _number(pattern: Column, values: dict[tuple, int], default: int) -> Column:
    return _by_pattern(pattern, {p: F.lit(v).cast("long") for p, v in values.items()}, F.lit(default).cast("long"))


def _is_picked(pattern: Column, rank: Column, cut: dict[tuple, int], changed: dict[tuple, set[int]]) -> Column:
    """Whether a rank is below its pattern's cut, or the other way round for those that were changed."""
    singles = {p: F.array(*map(F.lit, sorted(r))).cast("array<long>") for p, r in changed.items() if r}
    return (rank < _number(pattern, cut, 0)) != F.array_contains(_by_pattern(pattern, singles, F.array().cast("array<long>")), rank)


def _pick(keyed: DataFrame, gaps: dict[tuple, int]) -> tuple[dict[tuple, int], dict[tuple, set[int]]]:
    """Fill each pattern's gap with whole documents: all ranks below a cut, but for a few single changes.

    The cut is where the running sum of sizes would pass the gap. What is left
    then is closed by adding the document whose size comes nearest to it, or,
    where this was too much, by dropping one, as long as either comes closer.
    At last one document may take another's place.
    """
    pattern, rank = F.col("pattern"), F.col("rank")
    cut, left = dict.fromkeys(gaps, 0), dict(gaps)
    width = _RANKS
    for step in _STEPS:
        ahead = rank - _number(pattern, cut, _RANKS)
        sums = (keyed.where((ahead >= 0) & (ahead < width)).groupBy("pattern", F.floor(ahead / step).alias("bucket"))
                .agg(F.sum("size").alias("size")).collect())  # at most 4096 rows a pattern
        start, buckets = dict(cut), {}
        for r in sums:
            buckets.setdefault(tuple(r["pattern"]), []).append((r["bucket"], r["size"]))
        for p in cut:
            cut[p] = start[p] + width
            for number, amount in sorted(buckets.get(p, ())):
                if amount > left[p]:
                    cut[p] = start[p] + number * step
                    break
                left[p] -= amount
        width = step
    changed: dict[tuple, set[int]] = {p: set() for p in gaps}
    for _ in range(_CLOSING_PICKS):
        room = _number(pattern, left, 0)
        fits = (_is_picked(pattern, rank, cut, changed) == (room < 0)) & (F.col("size") < 2 * F.abs(room))
        nearest = (keyed.where(fits).groupBy("pattern")
                   .agg(F.min(F.struct(F.abs(F.abs(room) - F.col("size")).alias("off"), "rank", "size")).alias("best")).collect())
        for r in nearest:
            p, best = tuple(r["pattern"]), r["best"]
            changed[p] ^= {best["rank"]}
            left[p] += best["size"] if left[p] < 0 else -best["size"]
        if not nearest:
            break
    off = _number(pattern, left, 0) != 0
    short = (keyed.where(off).groupBy("pattern", _is_picked(pattern, rank, cut, changed).alias("picked"), (F.col("size") % _REMAINDERS).alias("rest"))
             .agg(F.min(F.struct("size", "rank")).alias("doc")).collect())  # at most 128 rows a pattern
    swaps: dict[tuple, tuple[list, list]] = {}
    for r in short:
        swaps.setdefault(tuple(r["pattern"]), ([], []))[r["picked"]].append(tuple(r["doc"]))
    for p, (free, picked) in swaps.items():
        distance, _, *ranks = min(((abs(left[p] - a + b), a, x, y) for a, x in free for b, y in picked), default=(abs(left[p]), 0))
        if distance < abs(left[p]):
            changed[p] ^= set(ranks)
    return cut, changed


def plan_mix(docs: DataFrame, quotas: dict, sources: str = "sources", size: str = "size", doc_id: str = "doc_id",
             max_passes: int = 2, seed: int = 0) -> Column:
    """How often the mix takes each document, from 0 to ``max_passes``, as a column over the same three columns.

    ``sources`` is an array of the sources that hold the document, ``size`` its
    words, and ``quotas`` the words wanted of each source. ``docs`` is read
    several times and should be stored. Only sums by set of sources come to the
    driver; their number depends on how the sources overlap, not on the data.
    A document without size, sources or quota is taken 0 times. Rows that
    repeat both id and size are picked together. The same seed picks the same
    documents.
    """
    pattern = F.array_sort(F.array_distinct(F.col(sources)))
    length = F.coalesce(F.col(size).cast("long"), F.lit(0).cast("long"))
    rank = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), length), F.lit(_RANKS))
    keyed = docs.select(pattern.alias("pattern"), length.alias("size"), rank.alias("rank")).where("size > 0 and pattern is not null")
    patterns = {tuple(r["pattern"]): r["size"] for r in keyed.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    wanted = route(patterns, quotas, max_passes)
    cut, changed = _pick(keyed, {p: wanted[p] % n for p, n in patterns.items()})
    passes = _number(pattern, {p: wanted[p] // n for p, n in patterns.items()}, 0) + _is_picked(pattern, rank, cut, changed).cast("long")
    return F.when(length > 0, passes).otherwise(0).cast("int")
