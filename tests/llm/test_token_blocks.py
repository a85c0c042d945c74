import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetra.llm.queries import tokenizer_path
from telemetra.llm.range_coder import MAX_ID, decode_blocks, encode_blocks
from telemetra.llm.token_blocks import read_tokens, write_tokens
from telemetra.session import new_work_dir


@pytest.mark.parametrize("kinds", [1, 2, 3, 40, 1000, MAX_ID + 1])
def test_blocks_come_back_and_stand_alone(kinds):
    rng = np.random.default_rng(kinds)
    ids = rng.integers(0, kinds, (7, 900)).astype(np.uint32)
    ids[1] = MAX_ID
    ids[2, 300:] = ids[2, :600]  # passages that come again
    codes = encode_blocks(ids)
    assert (decode_blocks(codes, 900) == ids).all()
    assert (decode_blocks(codes[2:3], 900) == ids[2:3]).all() and encode_blocks(ids[2:3]) == codes[2:3]
    assert len(codes[1]) < 60
    decode_blocks([b"", b"\xff" * 900], 500)  # made up: damaged codes give some ids


def test_repeated_passages_take_less_room():
    rng = np.random.default_rng(0)
    fresh = rng.integers(0, 5000, (2, 2000)).astype(np.uint32)
    fresh[1] = np.tile(fresh[1, :100], 20)
    plain, repeated = map(len, encode_blocks(fresh))
    assert repeated < plain / 4


def test_table_gives_back_all_tokens(spark):
    rng = random.Random(1)
    words = ["Hello,", "world", "it's", '"', "naïve", "10%", "日本", "a\x1cb"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60)))) for i in rng.sample(range(-50, 5000), 300)]
    rows += [(rows[0][0], rows[0][1]), (9000, None), (9001, ""), (None, "no id"), (9002, "word " * 20_000), (9003, " \n ")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, part string")
    folder = new_work_dir(spark, "test-tokens")
    write_tokens(docs, folder, tokenizer_path())
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    got = read_tokens(spark, folder).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got] == want

    damaged = new_work_dir(spark, "test-tokens")
    table = spark.read.parquet(folder)
    table.withColumn("sums", F.transform("sums", lambda s: s + 1)).write.parquet(damaged)
    with pytest.raises(Exception, match="damaged block"):
        read_tokens(spark, damaged).count()
    empty = new_work_dir(spark, "test-tokens")
    write_tokens(docs.limit(0), empty, tokenizer_path())
    assert read_tokens(spark, empty).count() == 0
