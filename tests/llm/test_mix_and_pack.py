import os
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetra.llm import packing
from telemetra.llm.mixing import plan_mix, route, share_out
from telemetra.llm.packing import pack_documents, plan_bins
from telemetra.llm.queries import source_targets, tokenizer_path


def test_shares_stop_at_twice_the_source():
    assert share_out({"a": 100, "b": 10, "c": 100}, {"a": 1, "b": 3, "c": 1}, 210) == {"a": 95.0, "b": 20.0, "c": 95.0}
    assert share_out({}, {}, 0) == {}


def test_flow_uses_shared_documents_where_they_are_needed():
    patterns = {("a",): 100, ("a", "b"): 100, ("b",): 20}
    assert route(patterns, {"a": 100, "b": 100}, 2) == {("a",): 80, ("a", "b"): 100, ("b",): 20} or \
        sum(route(patterns, {"a": 100, "b": 100}, 2).values()) == 200
    repeated = route({("a",): 10, ("b",): 10}, {"a": 15, "b": 5}, 2)
    assert repeated == {("a",): 15, ("b",): 5}


def test_mix_comes_near_each_target(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["x", "x", "x", "y", None]), rng.randrange(0, 300)) for i in range(600)]
    rows += [(7, "y", 5), (7, "y", 5), (None, "x", 9), (8, "y", None)]
    docs = spark.createDataFrame([(*r, "taken", 1.0) for r in rows], "doc_id long, source string, size long, pattern string, rank double")
    targets = source_targets(docs)
    wanted = {s: target for s, (_, target) in targets.items()}
    docs = docs.withColumn("sources", F.array("source"))

    def mixed():
        return docs.withColumn("passes", plan_mix(docs, wanted)).collect()

    found = mixed()
    assert len(found) == len(rows)
    for source in ("x", "y", None):
        taken = sum((r.size or 0) * r.passes for r in found if r.source == source)
        assert abs(taken - wanted[source]) <= 1
    assert all(0 <= r.passes <= 2 for r in found)
    key = lambda r: (r.doc_id or -1, r.source or "", r.size or 0, r.passes)
    assert sorted(map(key, found)) == sorted(map(key, mixed()))
    assert source_targets(docs.limit(0)) == {}


def test_documents_of_several_sources_count_for_each(spark):
    docs = spark.createDataFrame([(i, ["a", "b"] if i % 3 else ["b", "a", "b"], 10) for i in range(30)], "doc_id long, sources array<string>, size int")
    taken = docs.select((plan_mix(docs, {"a": 100, "b": 100}) * 10).alias("words"), plan_mix(docs, {}).alias("none")).collect()
    assert sum(r.words for r in taken) == 200 and {r.none for r in taken} == {0}


@pytest.mark.parametrize("counts", [{6: 2, 5: 2, 4: 3, 3: 3}, {7: 3, 4: 3, 3: 3, 2: 1}, {10: 4}, {1: 25}, {6: 5}, {}])
def test_bins_hold_every_piece(counts):
    plan = plan_bins(counts, 10)
    used = {x: sum(c.get(x, 0) * times for c, times in plan) for x in counts}
    assert used == counts
    assert all(sum(x * n for x, n in chosen.items()) <= 10 for chosen, _ in plan)


def test_search_beats_the_greedy_packing():
    # Best fit needs three bins of 12 here; 6+4+2 and 5+4+3 fill two.
    assert sum(times for _, times in plan_bins({6: 1, 5: 1, 4: 2, 3: 1, 2: 1}, 12)) == 2


def test_sequences_are_gapless_and_hold_the_ids(spark):
    rng = random.Random(1)
    words = ["Hello,", "world", "it's", "naïve", "10%", "日本", "<|endoftext|>", "x y", "a\x1cb", "ÉCOLE..."]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60)))) for i in range(150)]
    rows += [(3, rows[3][1]), (200, None), (201, ""), (None, "no id"), (202, "word " * 900), (203, " \n ")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string")
    got = pack_documents(docs, tokenizer_path(), capacity=128).collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for doc_id, text in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        for k, at in enumerate(range(0, len(ids), 128)):
            part = ids[at:at + 128]
            want.append((doc_id or -1, k, at, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128
    assert len(ends) <= -(-sum(ends.values()) // 128) + 1
    assert pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_ids_stay_right_when_words_are_forgotten():
    encode, plain = packing.WordEncoder(tokenizer_path(), kept_words=5), Tokenizer.from_file(tokenizer_path())
    for text in ["One, two; ONE", "Ångström été. ÉTÉ", "three four five six", "one Two!? it's", "One, two; six"] * 2:
        ids = plain.encode(text, add_special_tokens=False).ids
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids)
        assert len(encode.seen) < 15


def test_search_tries_other_fillings_without_waste():
    counts = {6: 1, 5: 2, 4: 5, 3: 2}
    plan = plan_bins(counts, 14)
    assert sum(times for _, times in plan) == 3
    assert {x: sum(chosen.get(x, 0) * times for chosen, times in plan) for x in counts} == counts
