import random
import struct

import pytest

from telemetra.llm.token_files import count_tokens


def plain(ids, separator):
    out, begin = [], 0
    for i, x in enumerate([*ids, separator]):
        if x == separator and (i < len(ids) or begin < len(ids)):
            out.append((len(out), begin, i - begin))
            begin = i + 1
    return out


@pytest.mark.parametrize("width, code", [(2, "H"), (4, "I")])
def test_counts_equal_those_of_one_pass(spark, tmp_path, width, code):
    rng = random.Random(width)
    files = {"empty": [], "only": [0], "none": [5] * 40, "two": [0, 0], "tail": [1, 0, 7]}
    files |= {f"f{i}": [0 if rng.random() < p else rng.randrange(1, 60_000) for _ in range(rng.randrange(400))] for i, p in enumerate((0.3, 0.02, 0.01, 0.9))}
    files["long"] = [0 if i % 9001 == 5 else 256 for i in range(40_000)]
    for name, ids in files.items():
        (tmp_path / name).write_bytes(struct.pack(f"<{len(ids)}{code}", *ids))
    got = {}
    for r in count_tokens(spark, f"file://{tmp_path}", 0, width, block_tokens=16).collect():
        got.setdefault(r.file.rsplit("/", 1)[1], []).append((r.document, r.start, r.n_tokens))
    assert {k: sorted(v) for k, v in got.items()} == {k: plain(v, 0) for k, v in files.items() if v}


def test_a_cut_id_is_an_error(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"123456")
    with pytest.raises(Exception, match="ends within an id"):
        count_tokens(spark, f"file://{tmp_path}", 0).count()
