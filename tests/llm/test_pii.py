import random
import re
from itertools import product

import numpy as np
import pytest

from telemetra.llm.crf import fit_chains, viterbi
from telemetra.llm.pii import PATTERN_KINDS, _word_class, find_personal_data, fit_personal_data, labelled_sentences, pattern_spans


def plain_spans(text):
    """The patterns as they are written, without shortcuts."""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and luhn % 10 == 0:
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_patterns_match_their_definition():
    rng = random.Random(2)
    parts = ["a.b@", "x", "@", "mail-1", ".com", ".", " ", "1", "255", "256", "0", "-", "+49", "(", ")", "4111 1111 1111 1111", "é", "+", "4532015112830366"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_are_fast():
    for text in ("x" * 3_000_000, "1" * 3_000_000, "a@" * 500_000, "1." * 500_000, "+1 " * 500_000):
        pattern_spans(text)


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    follow, first, last = rng.normal(size=(3, 3)), rng.normal(size=3), rng.normal(size=3)
    lengths = np.array([1, 4, 2, 5, 3])
    starts = np.cumsum(lengths) - lengths
    scores = rng.normal(size=(lengths.sum(), 3))
    got = viterbi(scores, starts, lengths, follow, first, last)
    for s, n in zip(starts, lengths):
        def value(path):
            return first[path[0]] + last[path[-1]] + sum(scores[s + i, y] for i, y in enumerate(path)) + sum(follow[a, b] for a, b in zip(path, path[1:]))
        assert tuple(got[s:s + n]) == max(product(range(3), repeat=int(n)), key=value)


def test_chains_learn_from_neighbours():
    rng = random.Random(0)
    chains = []
    for _ in range(60):
        words = rng.choices("abc", k=rng.randrange(1, 9))
        chains.append([([w], "after a" if i and words[i - 1] == "a" else f"is {w == 'a'}") for i, w in enumerate(words)])
    model = fit_chains(chains[:40])
    right = total = 0
    for chain in chains[40:]:
        scores = np.array([model.score(f) for f, _ in chain])
        path = viterbi(scores, np.array([0]), np.array([len(chain)]), model.follow, model.first, model.last)
        right += sum(model.labels[k] == y for k, (_, y) in zip(path, chain))
        total += len(chain)
    assert right / total > 0.7


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data(labelled_sentences(spark))


# People and numbers in these texts are made up for the test.
@pytest.mark.parametrize("text, wanted", [
    ("Ask Mr. Robert Green, please.", {"name:Mr. Robert Green"}),
    ("Der Brief von Frau Erika Klein ist da.", {"name:Frau Erika Klein"}),
    ("Her SSN is 321-54-9876, he said.", {"national_id:321-54-9876"}),
    ("Send it to IBAN DE44 5001 0517 5407 3249 31 now", {"account:DE44 5001 0517 5407 3249 31"}),
    ('Und dann token = "0f3c9e7714aab2d94c5e81f06b7d2a93c4e5f601" im Text', {"secret:0f3c9e7714aab2d94c5e81f06b7d2a93c4e5f601"}),
    ("Stone Stone Stone Stone. Tor Tor Tor tor. Under the Old Public License, of", set()),
    ("Wald " * 70 + "in", set()),
    ("The tree was green. It had 12 leaves. Is the of", set()),
    ("Write to jo.doe@example.org or +49 30 1234567", {"email:jo.doe@example.org", "phone:+49 30 1234567"}),
    (None, set()), ("", set()), (" \n", set())])
def test_field_adds_what_has_no_pattern(spark, model, text, wanted):
    docs = spark.createDataFrame([(text, "x"), (text, "x")], "text string, kind string")
    for row in find_personal_data(docs, model).collect():
        assert {f"{s.kind}:{text[s.start:s.end]}" for s in row.personal_data} == wanted
        assert all(s.by_pattern == (s.kind in PATTERN_KINDS) for s in row.personal_data)
    assert find_personal_data(docs.limit(0), model).count() == 0


def test_long_words_are_looked_at_whole():
    assert _word_class("a" * 50 + "1")[0] == "x9"
