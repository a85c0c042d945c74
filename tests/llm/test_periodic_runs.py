import random

from telemetra.llm import periodic_runs
from telemetra.llm.periodic_runs import collapse_runs


def plain_runs(words):
    """Every stretch of every period, kept where no smaller period has it."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        begin = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - begin >= max(6, 4 * q):
                    found.setdefault((begin, i - begin), q)
                begin = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_texts():
    rng = random.Random(7)
    texts = [None, "", " \n ", "a " * 5, "a " * 6, "a " * 3000, "a b " * 900 + "c", "a a b " * 70 + "a a a a a a a"]
    for _ in range(700):
        words = []
        while len(words) < rng.randrange(80):
            part = rng.choices("abcdé", k=rng.choice([1, 1, 2, 3, 5, 8, 13]))
            words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[:rng.randrange(len(part) + 1)]
        texts.append(" ".join(words))
    long = [f"w{i}" for i in range(900)]
    return texts + [" ".join(long * 5), " ".join(long * 3 + long[:899]), texts[20], texts[20]]


def test_runs_equal_those_of_all_periods(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_BATCH_WORDS", 500)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r.periodic for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == want, text
        assert got[i].collapsed == plain_collapse(words, want)
    assert collapse_runs(docs.limit(0)).count() == 0
