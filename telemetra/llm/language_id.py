"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per hash bucket and one
column per language. It is broadcast, and texts are scored in numpy batches by
summing the rows of the buckets that their n-grams fall into.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDERS = 4
BUCKETS = 1 << 16
_SPACE = 32
_BLOCK = 1 << 18
_GROUP_CHARS = 1 << 21
#: N-grams overlap, so their evidence isn't independent; a text counts as at most so many independent ones.
_EVIDENCE = 60
#: So many texts are taken out of Arrow at a time.
_TEXTS = 500
_letters: np.ndarray | None = None


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_prob: np.ndarray


def _folded(text: str) -> np.ndarray:
    """Code points, letters in lower case and everything else as a space."""
    global _letters
    if _letters is None:
        points = (chr(i) for i in range(0x110000))
        _letters = np.array([ord(c.lower()[0]) if c.isalpha() else _SPACE for c in points], dtype=np.uint32)
    return _letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]


def _groups(texts: list[str]) -> Iterator[list[int]]:
    """Positions of consecutive texts of about two million characters together."""
    group, size = [], 0
    for i, text in enumerate(texts):
        group.append(i)
        size += len(text)
        if size >= _GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _buckets(codes: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The bucket of the n-gram of each order that starts at each of the first ``n`` positions."""
    value = np.zeros(n, dtype=np.uint32)
    for order in range(ORDERS):
        value = (value + codes[order:order + n] + np.uint32(1)) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        yield value % np.uint32(BUCKETS)


def _blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of positions: its codes with those that follow, which positions count, and the texts' starts."""
    starts = np.cumsum([0, *(len(t) + 4 for t in texts)])
    codes = np.concatenate([_folded("".join(f" {t}   " for t in texts)), np.full(ORDERS, _SPACE, dtype=np.uint32)])
    for at in range(0, int(starts[-1]), _BLOCK):
        n = min(_BLOCK, int(starts[-1]) - at)
        part = codes[at:at + n + ORDERS]
        yield part, (part[:n] != _SPACE) | (part[1:n + 1] != _SPACE), starts - at


def count_ngrams(texts: list[str]) -> np.ndarray:
    """How often each bucket occurs in the texts."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for group in _groups(texts):
        for codes, counted, _ in _blocks([texts[i] for i in group]):
            for found in _buckets(codes, len(counted)):
                total += np.bincount(found[counted], minlength=BUCKETS)
    return total


def score_texts(texts: list[str], log_prob: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text under each language, and the number of positions that it sums over."""
    total = np.zeros((len(texts), log_prob.shape[1]))
    counts = np.zeros(len(texts))
    for group in _groups(texts):
        for codes, counted, starts in _blocks([texts[i] for i in group]):
            score = np.zeros((len(counted), log_prob.shape[1]), dtype=np.float32)
            for found in _buckets(codes, len(counted)):
                score += log_prob[found]
            score[~counted] = 0
            first = int(np.searchsorted(starts, 0, side="right")) - 1
            last = int(np.searchsorted(starts, len(counted), side="left"))
            cuts = np.maximum(starts[first:last], 0)
            rows = np.array(group[first:last])
            total[rows] += np.add.reduceat(score, cuts, axis=0, dtype=np.float64)
            counts[rows] += np.add.reduceat(counted.astype(np.int64), cuts)
    return total, counts


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       texts_per_language: int = 3000) -> LanguageModel:
    """Learn the model from a bounded, seeded sample of labelled rows.

    About ``texts_per_language`` texts of each language are read, all of them
    where a language has fewer. Rows without a label or text are left out. The
    result on the driver has one row per language; without any labelled row the
    model has no language and every text is undetermined.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((BUCKETS, 0), dtype=np.float32))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))))
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.where(spread < share[F.col("lang")])

    def counted(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for language in set(langs):
                found = count_ngrams([t for t, x in zip(texts, langs) if x == language])
                total[language] = total.get(language, 0) + found
        for language, found in total.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(found[at], pa.int64())], ["lang", "bucket", "n"])

    counts = (sample.mapInArrow(counted, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n")).collect())
    counts.sort(key=lambda r: r["lang"])
    matrix = np.full((BUCKETS, len(counts)), 0.5)
    for i, row in enumerate(counts):
        matrix[row["bucket"], i] += row["n"]
    log_prob = np.log(matrix / matrix.sum(axis=0)).astype(np.float32)
    return LanguageModel(tuple(r["lang"] for r in counts), log_prob)


def detect_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                    prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add each text's likeliest language and its probability.

    Whole texts are scored. A text that is null or has no letter gets ``und``
    and 0.0. Columns that already have the names of the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.log_prob)
    languages = [*model.languages, UNDETERMINED]

    def judged(texts: list[str], log_prob: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, sure = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
        known = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
        if log_prob.shape[1] and known.any():
            total, n = score_texts([t for t, k in zip(texts, known) if k], log_prob)
            evidence = total * (np.minimum(n, _EVIDENCE) / n)[:, None]
            odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
            best[known] = evidence.argmax(axis=1)
            sure[known] = 1 / odds.sum(axis=1)
        return best, sure

    @F.arrow_udf("struct<language:string,probability:double>")
    def detected(column: pa.Array) -> pa.Array:
        parts = [judged([t.as_py() or "" for t in column.slice(at, _TEXTS)], shared.value) for at in range(0, max(1, len(column)), _TEXTS)]
        best, sure = (np.concatenate(p) for p in zip(*parts))
        names = pa.array(languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(sure)], ["language", "probability"])

    found = docs.withColumn("__language", detected(F.col(text)))
    return found.withColumns({prediction: F.col("__language.language"), score: F.col("__language.probability")}).drop("__language")
