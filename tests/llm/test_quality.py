import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.llm import quality
from telemetra.llm.quality import breaks_rules, flag_outliers, repeated_words, text_statistics


def plain_repeats(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    return len({k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)})


def test_repeated_words_by_comparing_all_windows():
    rng = random.Random(4)
    for _ in range(300):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(40))]
        assert repeated_words(words) == plain_repeats(words)
    many = [b"%d" % i for i in range(30_000)] + [b"%d" % i for i in range(7, 14)]
    assert repeated_words(many) == 14


def test_counts_of_odd_texts(spark):
    rows = [(None,), ("",), ("é# a1\n\né# a1\n \na\x0bb|",), ("x " * 12,)]
    got = [tuple(r.s) for r in spark.createDataFrame(rows, "text string").select(text_statistics().alias("s")).collect()]
    assert got == [(0,) * 7, (0,) * 7, (6, 11, 3, 2, 3, 1, 0), (12, 12, 0, 0, 1, 0, 12)]
    failed = spark.createDataFrame([(9, 0), (10, 2), (10, 3)], "n_words long, n_repeat_words long").select(breaks_rules()).collect()
    assert [r[0] for r in failed] == [True, False, True]


@pytest.mark.parametrize("broadcast_groups", [100_000, 0])
def test_outliers_of_correlated_groups(spark, monkeypatch, broadcast_groups):
    monkeypatch.setattr(quality, "_BROADCAST_GROUPS", broadcast_groups)
    rng = np.random.default_rng(0)
    rows = []
    for group, slope in (("a", 1.0), (None, -1.0)):
        x = rng.normal(size=600)
        y = slope * x + 0.1 * rng.normal(size=600)
        rows += [(i, group, float(a), float(b), False) for i, (a, b) in enumerate(zip(x, y))]
        # A third as many rows far away must not draw the estimate to them.
        rows += [(1000 + i, group, 2.0 + 0.05 * float(rng.normal()), -2.0 * slope, True) for i in range(150)]
    rows += [(5000 + i, "few", 100.0 * i, 0.0, i > 0) for i in range(9)] + [(1, "a", None, 1.0, False)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, x double, y double, outlier boolean").withColumn("planted", F.col("outlier"))
    got = flag_outliers(docs, [F.coalesce("x", F.lit(0.0)), F.col("y")], ["source"], F.col("x").isNotNull()).collect()
    assert len(got) == len(rows)
    assert all(r.outlier == r.planted for r in got)
    assert flag_outliers(docs.limit(0), [F.col("x"), F.col("y")], ["source"], F.lit(True)).count() == 0


def test_small_groups_are_held_against_wider_ones(spark):
    rng = np.random.default_rng(1)
    usual = {"de": 0.0, "en": 20.0}
    sizes = {("de", "web"): 300, ("de", "mail"): 5, ("en", "web"): 300, ("en", None): 1, ("fo", "web"): 4}
    rows = [(lang, source, usual.get(lang, 10.0) + float(rng.normal()), False) for (lang, source), n in sizes.items() for _ in range(n)]
    # What is usual in English is not in German; a language with few rows is held against all.
    rows += [("de", "mail", 20.0, True), ("en", None, 0.0, True), ("fo", "web", 500.0, True)]
    docs = spark.createDataFrame(rows, "lang string, source string, x double, planted boolean")
    got = flag_outliers(docs, [F.col("x")], ["lang", "source"], F.lit(True)).collect()
    assert len(got) == len(rows)
    assert [r for r in got if r.outlier != r.planted] == []
