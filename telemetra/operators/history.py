"""Attribute history: type-2 versions of a dimension and as-of lookups into them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.operators.joins import DEFAULT_BROADCAST_ROWS, DEFAULT_HOT_SHARE, broadcast_if_small, hot_keys


def scd2_versions(current: DataFrame, snapshot: DataFrame, key: str, columns: Sequence[str],
                  at: Column, valid_from: str = "updated_at") -> DataFrame:
    """Versions with validity intervals after applying a snapshot at instant ``at``.

    Each stored row is a version valid from its ``valid_from`` column. A
    snapshot row that differs NULL-safely in any attribute closes the stored
    version at ``at`` and opens a new one there; a new key opens one version
    at ``at``; unchanged and absent keys keep one open version. Output:
    key, attributes, valid_from, valid_to (exclusive, NULL while open), is_current.
    """
    cols = list(columns)
    t = current.select(key, *cols, F.col(valid_from).alias("_vf")).withColumn("_in_t", F.lit(True))
    s = snapshot.select(key, *[F.col(c).alias(f"_s_{c}") for c in cols]).withColumn("_in_s", F.lit(True))
    j = t.join(s, key, "full_outer")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    changed = in_t & in_s & differs
    old = j.where(in_t).select(key, *cols, F.col("_vf").alias("valid_from"),
                               F.when(changed, at).cast("timestamp").alias("valid_to"))
    new = j.where(in_s & (~in_t | differs)).select(
        key, *[F.col(f"_s_{c}").alias(c) for c in cols], at.cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))
    return old.unionByName(new).withColumn("is_current", F.col("valid_to").isNull())


def asof_join(facts: DataFrame, versions: DataFrame, key: str, ts: str, columns: Sequence[str],
              valid_from: str = "valid_from", valid_to: str = "valid_to",
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Left as-of join: each fact takes ``columns`` of its key's version with
    ``valid_from <= ts < valid_to`` (``valid_to`` NULL meaning open).

    An equi-join on the key with a range condition; versions of one key do not
    overlap, so each fact matches at most one. The versions are broadcast when
    proven small; otherwise hot keys are split off and joined through a
    broadcast of their own versions, the rest shuffled.
    """
    v = versions.select(F.col(key).alias("_vkey"), F.col(valid_from).alias("_vfrom"),
                        F.col(valid_to).alias("_vto"), *columns)

    def _join(f: DataFrame, vv: DataFrame) -> DataFrame:
        cond = ((f[key] == vv["_vkey"]) & (f[ts] >= vv["_vfrom"])
                & (vv["_vto"].isNull() | (f[ts] < vv["_vto"])))
        return f.join(vv, cond, "left").drop("_vkey", "_vfrom", "_vto")

    vb, small = broadcast_if_small(v, max_broadcast_rows)
    if small:
        return _join(facts, vb)
    hot = hot_keys(facts, key, hot_share)
    if not hot:
        return _join(facts, v)
    is_hot = F.col(key).isin(hot)
    hot_part = _join(facts.where(is_hot), F.broadcast(v.where(F.col("_vkey").isin(hot))))
    cold_part = _join(facts.where(~is_hot | F.col(key).isNull()), v.where(~F.col("_vkey").isin(hot)))
    return hot_part.unionByName(cold_part)
