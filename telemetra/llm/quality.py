"""Quality rules: fixed limits on a text's statistics, and robust multivariate outliers.

Texts of one language and source are alike in their statistics. For each such
group the minimum-covariance-determinant estimate, centre and covariance of the
tightest three quarters of its rows, is found by concentration steps, each a
pass of sums over all rows. Texts far from their group's centre are rejected.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import utf8
from telemetra.operators.joins import row_count_at_most

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: A text needs so many words, and at most this share of them in repeated windows.
MIN_WORDS, MAX_REPEATED = 10, 0.2
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_digits", "n_lines", "n_dup_lines", "n_repeat_words")
#: The least spread that a statistic is taken to have; most texts of a group may have no symbol or repeat at all.
_FLOOR = 0.05
#: An estimate takes half a kilobyte, so that a broadcast has 50 MB at most.
_BROADCAST_GROUPS = 100_000
#: Among more groups, the rows of each are dealt to so many tasks.
_PARTS = 64


def repeated_words(words: list[bytes]) -> int:
    """Words in a window of five that occurs twice or more, its first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    rank, size = ids, len(numbers)
    for width in range(1, WINDOW):  # number the different windows of each width, so that no two share a number
        rank = rank[:len(words) - width] * len(numbers) + ids[width:]
        size *= len(numbers)
        if size * len(numbers) >= 1 << 62:
            found, rank = np.unique(rank, return_inverse=True)
            size = len(found)
    _, group, count = np.unique(rank, return_inverse=True, return_counts=True)
    at = np.flatnonzero(count[group] > 1)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def _counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    spaces = len(text) - sum(map(len, words))
    return (len(words), len(text.decode()) - spaces, len(text) - len(text.translate(None, SYMBOLS)),
            len(text) - len(text.translate(None, b"0123456789")), len(lines), len(lines) - len(set(lines)), repeated_words(words))


def text_statistics(text: str = "text") -> Column:
    """Counts of the whole text as a struct of longs; null is empty.

    n_words, word_chars (code points), n_symbols, n_digits, n_lines (with a
    word), n_dup_lines (equal to an earlier one) and n_repeat_words.
    """

    @F.arrow_udf(f"struct<{','.join(f'{c}:long' for c in _COUNTS)}>")
    def counted(column: pa.Array) -> pa.Array:
        rows = np.array([_counts(t.as_py()) for t in column], dtype=np.int64).reshape(-1, len(_COUNTS))
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(_COUNTS))], list(_COUNTS))

    return counted(utf8(text))


def breaks_rules() -> Column:
    """Whether a row's n_words and n_repeat_words break the fixed limits."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def statistic_vector() -> list[Column]:
    """The counts as roughly normal values. Few words say little, so shares start from a common value."""

    def share(part: str, whole: str, usual: float, weight: int) -> Column:
        return (F.col(part) + usual * weight) / (F.col(whole) + weight)

    return [F.log1p("n_words") / 4, F.log(share("word_chars", "n_words", 5.0, 50)), F.sqrt(share("n_symbols", "word_chars", 0.0, 200)),
            F.sqrt(share("n_digits", "word_chars", 0.0, 200)), share("n_dup_lines", "n_lines", 0.0, 5),
            share("n_repeat_words", "n_words", 0.0, 50)]


def _chi_square(chance: float, dims: int) -> float:
    """The quantile of the chi-square distribution (Wilson and Hilferty)."""
    spread = 2 / (9 * dims)
    return dims * (1 - spread + NormalDist().inv_cdf(chance) * math.sqrt(spread)) ** 3


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _fitted(moments: Column, dims: int) -> Column:
    """Centre and inverse covariance from the means of the values and of their products."""
    upper = np.triu_indices(dims)

    @F.arrow_udf("struct<center:array<double>,inverse:array<double>>")
    def inverted(column: pa.Array) -> pa.Array:
        sums = _numbers(column, dims + len(upper[0]))
        center = sums[:, :dims]
        cov = np.zeros((len(sums), dims, dims))
        cov[:, upper[0], upper[1]] = cov[:, upper[1], upper[0]] = sums[:, dims:]
        cov += np.eye(dims) * _FLOOR ** 2 - center[:, :, None] * center[:, None, :]
        inverse = np.linalg.inv(cov).reshape(len(sums), -1)
        lists = [pa.array(list(x), pa.list_(pa.float64())) for x in (center, inverse)]
        return pa.StructArray.from_arrays(lists, ["center", "inverse"])

    return inverted(moments)


def _distance(vector: str, fit: str, dims: int) -> Column:
    """The squared Mahalanobis distance of a row from its group's centre."""

    @F.arrow_udf("double")
    def measured(vectors: pa.Array, centers: pa.Array, inverses: pa.Array) -> pa.Array:
        off = _numbers(vectors, dims) - _numbers(centers, dims)
        return pa.array(np.einsum("ni,nij,nj->n", off, _numbers(inverses, dims * dims).reshape(-1, dims, dims), off))

    return measured(F.col(vector), F.col(f"{fit}.center"), F.col(f"{fit}.inverse"))


def _with_figures(rows: DataFrame, figures: DataFrame, few: bool, group: str = "group", how: str = "inner") -> DataFrame:
    """Join to each row what ``figures`` has for its group, without bringing a large group's rows together."""
    if few:
        return rows.join(F.broadcast(figures), group, how)
    dealt = rows.withColumn("__part", F.monotonically_increasing_id() % _PARTS)
    copies = figures.withColumn("__part", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, _PARTS - 1)))))
    return dealt.join(copies, [group, "__part"], how).drop("__part")


def robust_fits(rows: DataFrame, dims: int, core: float = 0.75, steps: int = 4) -> DataFrame:
    """Centre, inverse covariance and typical distance of each group of ``rows`` (group, vector).

    Starts from medians and quartiles. Each step keeps the share ``core`` of a
    group's rows that lie nearest and takes their mean and covariance, which
    never raises the determinant. Returns group, fit and middle.
    """
    value = [F.col("vector")[i] for i in range(dims)]
    quartiles = rows.groupBy("group").agg(*(F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, v in enumerate(value)))
    spread = [(F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349 for i in range(dims)]
    middle = [F.col(f"q{i}")[1] for i in range(dims)]
    start = [*middle, *(middle[i] * middle[j] + (spread[i] ** 2 if i == j else 0) for i in range(dims) for j in range(i, dims))]
    fits = quartiles.select("group", _fitted(F.array(*start), dims).alias("fit")).checkpoint()
    few = row_count_at_most(fits, _BROADCAST_GROUPS)
    products = [*value, *(value[i] * value[j] for i in range(dims) for j in range(i, dims))]
    for _ in range(steps):
        measured = _with_figures(rows, fits, few).select("group", "vector", _distance("vector", "fit", dims).alias("distance"))
        edges = measured.groupBy("group").agg(F.percentile_approx("distance", core, 1000).alias("edge"))
        means = (_with_figures(measured, edges, few).where("distance <= edge").groupBy("group")
                 .agg(*(F.avg(p).alias(f"m{i}") for i, p in enumerate(products))))
        fits = means.select("group", _fitted(F.array(*(f"m{i}" for i in range(len(products)))), dims).alias("fit")).checkpoint()
    measured = _with_figures(rows, fits, few).select("group", _distance("vector", "fit", dims).alias("distance"))
    typical = measured.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle"))
    return fits.join(typical, "group").checkpoint()


def _measures(rows: DataFrame, by: list[str], least_rows: int) -> DataFrame:
    """For each ``__group`` of ``rows``, the group that measures it and all those that its rows shape.

    The narrowest group with ``least_rows`` rows measures: the group itself, or
    a wider one that goes by fewer of the names in ``by``, the last left out
    first. Returns __group, measure and shaped.
    """
    wider = [F.struct(F.lit(n).alias("names"), *(F.when(F.lit(i < n), F.col("__group")[c]).alias(c) for i, c in enumerate(by)))
             for n in range(len(by) + 1)]
    around = rows.groupBy("__group").count().select("__group", "count", F.explode(F.array(*wider)).alias("group")).checkpoint()
    enough = around.groupBy("group").agg(F.sum("count").alias("size")).where(F.col("size") >= least_rows).select("group")
    measure = around.join(enough, "group").groupBy("__group").agg(F.max_by("group", "group.names").alias("measure")).checkpoint()
    used = around.join(measure.select(F.col("measure").alias("group")).distinct(), "group")
    return measure.join(used.groupBy("__group").agg(F.collect_list("group").alias("shaped")), "__group").checkpoint()


def flag_outliers(rows: DataFrame, vector: list[Column], by: list[str], judged: Column, chance: float = 1e-6, least_rows: int = 50,
                  output: str = "outlier") -> DataFrame:
    """Add whether a row lies farther from its group's centre than ``chance`` allows a normal one.

    ``rows`` is read in each step and should be stored. Only rows for which
    ``judged`` is true shape the groups and can be outliers. A group with fewer
    than ``least_rows`` of them is held against the next wider one, without the
    last name of ``by``, and at last against all rows; if these are too few as
    well, nothing tells what is usual and there are no outliers. Null counts as
    a group's name like any other; a column named ``output`` is replaced.
    """
    dims = len(vector)
    grouped = rows.withColumns({"__group": F.struct(*by), "__vector": F.array(*vector), "__judged": F.coalesce(judged, F.lit(False))})
    shaping = grouped.where("__judged").select("__group", F.col("__vector").alias("vector"))
    measures = _measures(shaping, by, least_rows)
    shaping = _with_figures(shaping, measures, row_count_at_most(measures, _BROADCAST_GROUPS), "__group")
    fits = robust_fits(shaping.select(F.explode("shaped").alias("group"), "vector"), dims)
    fits = measures.join(fits, F.col("measure") == F.col("group")).select("__group", F.struct("fit.*", "middle").alias("__fit"))
    found = _with_figures(grouped, fits, row_count_at_most(fits, _BROADCAST_GROUPS), "__group", "left")
    found = found.withColumn("__fit", F.when(F.col("__judged"), F.col("__fit")))
    # The core's covariance is too small for the whole group; the median distance says by how much.
    scale = F.greatest(F.lit(1.0), F.col("__fit.middle") / _chi_square(0.5, dims))
    limit = _chi_square(1 - chance, dims) * scale
    none = F.array_repeat(F.lit(0.0), dims * dims)
    fit = F.struct(F.coalesce("__fit.center", "__vector").alias("center"), F.coalesce("__fit.inverse", none).alias("inverse"))
    measured = found.withColumn("__fit_or_none", fit).withColumn("__distance", _distance("__vector", "__fit_or_none", dims))
    flagged = measured.withColumn(output, F.coalesce(F.col("__distance") > limit, F.lit(False)))
    return flagged.drop("__group", "__vector", "__judged", "__fit", "__fit_or_none", "__distance")
