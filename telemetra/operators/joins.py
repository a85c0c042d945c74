"""Dimension joins with a checked broadcast and a skew-safe fallback.

A dimension is broadcast only when a bounded count proves it small. Beyond
that bound the join shuffles, and keys that carry a large share of the fact
rows (a yard shuttle pinging every second) are split off and joined through a
broadcast of just their dimension rows, so no single task receives a hot key's
rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows that may be broadcast. Truck attributes are about a hundred
# bytes a row, so this bound keeps a broadcast under about 100 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000
# A key holding at least this share of the fact rows is treated as hot.
DEFAULT_HOT_SHARE = 0.01


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows; reads at most ``bound + 1`` rows."""
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``dim`` with a broadcast hint when its row count is proven at most ``max_rows``."""
    if row_count_at_most(dim, max_rows):
        return F.broadcast(dim), True
    return dim, False


def hot_keys(facts: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> list:
    """Keys holding at least ``share`` of the rows of ``facts``.

    At most ``1 / share`` keys can qualify, so the list is bounded. The count
    is a grouped aggregate combined before the shuffle.
    """
    counts = facts.groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return []
    rows = counts.where(F.col("count") >= max(1, math.ceil(total * share))).select(key).collect()
    return [r[0] for r in rows if r[0] is not None]


def dimension_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    split_hot_keys: bool = True,
    hot_share: float = DEFAULT_HOT_SHARE,
) -> DataFrame:
    """Equi-join ``facts`` to a dimension unique on ``key``.

    Broadcast when the dimension is proven small; otherwise shuffle, with hot
    fact keys joined separately against a broadcast of their few dimension rows.
    A stream can't be counted beforehand; its micro-batches shuffle as they are.
    """
    dim_b, small = broadcast_if_small(dim, max_broadcast_rows)
    if small:
        return facts.join(dim_b, key, how)
    if not split_hot_keys or facts.isStreaming:
        return facts.join(dim, key, how)
    hot = hot_keys(facts, key, hot_share)
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_dim = dim.where(is_hot)  # at most len(hot) rows: the key is unique in the dimension
    hot_part = facts.where(is_hot).join(F.broadcast(hot_dim), key, how)
    cold_part = facts.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def lookup_with_default(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    column: str,
    default,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left lookup of one dimension column; no match or a NULL value gives ``default``."""
    looked = dimension_join(facts, dim.select(key, column), key, "left", max_broadcast_rows)
    return looked.withColumn(column, F.coalesce(F.col(column), F.lit(default)))
