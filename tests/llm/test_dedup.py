import hashlib

import pytest
import xxhash

from telemetra.llm.common import WORD
from telemetra.llm.components import components
from telemetra.llm.exact_dedup import DigestIndex
from telemetra.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from telemetra.session import new_work_dir

SCHEMA = "doc_id long, text string, digest string, keep_id string"
ODD = [(1, "same text"), (2, "same text"), (9, "same text"), (3, None), (4, ""), (5, "Same text"), (None, "lost"), (None, "lost"),
       (7, "twice"), (7, "twice"), (8, "long " * 50_000), (10, "a\x00b \t\n"), (11, "eins zwei drei vier"), (12, "EINS  zwei drei\nvier")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "other", None) for i, t in rows], SCHEMA)


def test_copies_are_named_by_their_largest_id(spark):
    index = DigestIndex(spark, new_work_dir(spark, "test-index"), 4)
    docs = frame(spark, ODD)
    index.add(docs, "first")
    got = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in index.copies(docs).collect()}
    for doc_id, text in ODD:
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        group = [i for i, t in ODD if (t or "") == (text or "")]
        keep = max((i for i in group if i is not None), default=None)
        assert got[doc_id, digest] == (keep, len(group), doc_id == keep)
    assert index.copies(docs).count() == len(ODD)


def test_later_batches_bring_only_new_texts(spark):
    index = DigestIndex(spark, new_work_dir(spark, "test-index"), 4)
    first, second = frame(spark, ODD), frame(spark, [(100, "same text"), (101, "new"), (102, "new"), (103, None)])
    for name, docs in (("first", first), ("second", second), ("second", second)):
        index.add(docs, name)
    kept = index.first_seen(first, "first")
    assert kept.columns == first.columns
    assert sorted((r.text or "")[:20] for r in kept.collect()) == sorted({(t or "")[:20] for _, t in ODD})
    assert [(r.doc_id, r.text) for r in index.first_seen(second, "second").collect()] == [(102, "new")]
    again = DigestIndex(spark, index.location, 4)
    assert {r.keep_id for r in again.copies(second).collect()} == {9, 102, 4}
    assert index.first_seen(first.limit(0), "third").count() == 0


def test_an_index_keeps_its_number_of_buckets(spark):
    location = new_work_dir(spark, "test-index")
    docs = frame(spark, ODD)
    DigestIndex(spark, location, 8).add(docs, "first")
    with pytest.raises(ValueError, match="8 buckets"):
        DigestIndex(spark, location, 4)
    again = DigestIndex(spark, location, 8)
    again.add(docs, "second")
    assert again.copies(docs).count() == len(ODD)


def plain_fingerprint(text, k=3):
    import re
    words = re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


@pytest.mark.parametrize("text", ["", "one", "Two words", "Éa B c", "a b c d e f g a b c", "x\x0bY z w q r s"])
def test_fingerprint_matches_its_definition(text):
    assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def plain_groups(prints, bits):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_join_all_fingerprints_within_the_distance(spark, bits):
    import random
    rng = random.Random(5)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    centres = [rng.getrandbits(64) for _ in range(12)]
    # One centre has so many neighbours that their blocks are crowded.
    prints = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2 ** 64 - 1) for c in centres for _ in range(6)}
    prints |= {centres[0] ^ (1 << i) ^ (1 << j) for i in range(0, 30, 2) for j in range(i + 1, 30, 3)}
    prints = sorted(signed(p & (2 ** 64 - 1)) for p in prints)
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), bits)
    assert all(((r.a ^ r.b) & (2 ** 64 - 1)).bit_count() <= bits for r in links.collect())
    found = {r.node: r.root for r in components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == plain_groups(prints, bits)


def test_components_of_long_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = chain + [(100, 101), (101, 100), (102, 101), (7, 7), (200, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_groups(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = ODD + [(20, base), (21, base.replace("w7 ", "v7 ")), (22, base.upper())]
    got = near_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    prints = sorted({plain_fingerprint(t) for _, t in rows})
    groups = plain_groups(prints, 2)
    for r in got:
        members = [i for i, t in rows if groups[plain_fingerprint(t)] == groups[r.fingerprint] and i is not None]
        assert r.component_id == min(members, default=None)
    assert near_duplicates(frame(spark, [])).count() == 0
