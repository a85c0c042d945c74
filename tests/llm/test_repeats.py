import random

import pytest

from telemetra.llm.repeats import remove_repeats


def plain(rows, n):
    """Every window of every document, held against those of all smaller ids."""
    last = 1 << 63
    first = {}
    docs = [(last if i is None else i, (t or "").encode().split()) for i, t in rows]
    for i, words in docs:
        for at in range(len(words) - n + 1):
            key = tuple(words[at:at + n])
            first[key] = min(first.get(key, last), i)
    out = []
    for i, words in docs:
        gone = {k for at in range(len(words) - n + 1) if first[tuple(words[at:at + n])] < i for k in range(at, at + n)}
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("n", [5, 8, 13])
def test_same_words_go_as_by_comparing_all_windows(spark, n):
    rng = random.Random(n)
    vocabulary = [*"abcdefgh", "é", "Ab", "ab,"]
    passages = [rng.choices(vocabulary, k=k) for k in (5, 8, 12, 13, 14, 20, 60)]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(0, 30))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            begin = rng.randrange(len(passage))
            words += passage[begin:] if rng.random() < 0.3 else passage
            words += rng.choices(vocabulary, k=rng.randrange(0, 9))
        rows.append((rng.randrange(10_000), " ".join(words)))
    rows += [(5, None), (6, ""), (None, " ".join(passages[6])), (rows[0][0], rows[1][1]), rows[2], (9, "x " * 30_000), (8, "x " * 30_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, seed long").repartition(7)
    got = [(1 << 63 if r.doc_id is None else r.doc_id, r.repeats.n_words, r.repeats.n_removed, r.repeats.kept)
           for r in remove_repeats(docs, n).collect()]
    assert sorted(got) == plain(rows, n)


def test_spans_are_maximal_repeats(spark):
    shared = " ".join(f"s{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"a b {shared} c"), (2, f"d {shared} e {shared}")], "doc_id long, text string")
    got = {r.doc_id: [(s["first"], s["words"]) for s in r.repeats.spans] for r in remove_repeats(docs).collect()}
    assert got == {1: [], 2: [(1, 20), (22, 20)]}
    assert remove_repeats(docs.limit(0)).count() == 0


def test_windows_whose_hashes_agree_in_part_differ(spark):
    shared = " ".join(f"s{i}" for i in range(12))
    # The 64-bit hashes of these pairs of windows have the same upper half.
    texts = [f"{shared} w{i}" for i in (46067, 97398, 5202, 241762)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4, "doc_id")
    assert [r.repeats.kept for r in remove_repeats(docs).orderBy("doc_id").collect()] == texts
