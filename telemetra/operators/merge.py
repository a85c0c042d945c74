"""Keyed table maintenance as pure functions that return the next state.

Parquet has no row-level MERGE, so each merge is a join that computes the
next state (or, for insert-only tables, just the rows to append); writing it
is the caller's choice (see :mod:`telemetra.sources.tables`). Functions that
report counts tag each output row with an ``_action`` column:
``insert``, ``update``, ``keep`` or ``delete``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, KEEP, DELETE = "insert", "update", "keep", "delete"


def merge_insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not stored yet: the rows an insert-only merge appends.

    A stored key wins for good, whatever the source carries for it.
    """
    return source.join(target.select(*keys), list(keys), "left_anti")


def _tagged_outer(target: DataFrame, source: DataFrame, keys: Sequence[str]):
    t = target.withColumn("_in_t", F.lit(True))
    s = source.withColumn("_in_s", F.lit(True))
    t_cols = {c: f"_t_{c}" for c in target.columns if c not in keys}
    s_cols = {c: f"_s_{c}" for c in source.columns if c not in keys}
    t = t.withColumnsRenamed(t_cols)
    s = s.withColumnsRenamed(s_cols)
    return t.join(s, list(keys), "full_outer"), t_cols, s_cols


def merge_if_newer(target: DataFrame, source: DataFrame, keys: Sequence[str], order: str,
                   with_action: bool = False) -> DataFrame:
    """Insert new keys; replace a stored key only when the source ``order`` is strictly later.

    Columns only the target has keep their stored values. With ``with_action``
    an ``_action`` column tells insert, update or keep.
    """
    joined, t_cols, s_cols = _tagged_outer(target, source, keys)
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    take_source = in_s & (~in_t | (F.col(s_cols[order]) > F.col(t_cols[order])))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in s_cols:
            out.append(F.when(take_source, F.col(s_cols[c])).otherwise(F.col(t_cols[c])).alias(c))
        else:
            out.append(F.col(t_cols[c]).alias(c))
    for c in source.columns:
        if c not in keys and c not in t_cols:
            out.append(F.when(take_source, F.col(s_cols[c])).alias(c))
    if with_action:
        out.append(F.when(~in_t, F.lit(INSERT)).when(take_source, F.lit(UPDATE)).otherwise(F.lit(KEEP)).alias("_action"))
    return joined.select(*out)


def merge_if_changed(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     now: Column | None = None, stamp: str = "updated_at", with_action: bool = False) -> DataFrame:
    """Type-1 dimension upsert that touches a row only when an attribute really changed.

    Attributes are compared NULL-safely and exactly. A changed or new row takes
    the source attributes and ``stamp = now``; an unchanged row and a row absent
    from the source are kept whole. Nothing is deleted.
    """
    now = now if now is not None else F.current_timestamp()
    joined, t_cols, s_cols = _tagged_outer(target, source, keys)
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(t_cols[c]).eqNullSafe(F.col(s_cols[c]))
    take_source = in_s & (~in_t | differs)
    out = [F.col(k) for k in keys]
    for c in columns:
        out.append(F.when(take_source, F.col(s_cols[c])).otherwise(F.col(t_cols[c])).alias(c))
    out.append(F.when(take_source, now).otherwise(F.col(t_cols[stamp])).alias(stamp))
    if with_action:
        out.append(F.when(~in_t, F.lit(INSERT)).when(take_source, F.lit(UPDATE)).otherwise(F.lit(KEEP)).alias("_action"))
    return joined.select(*out)


def merge_replace_range(target: DataFrame, source: DataFrame, keys: Sequence[str], scope: Column,
                        with_action: bool = False) -> DataFrame:
    """Replace the rows of ``target`` inside ``scope`` with ``source``.

    Rows outside the scope are kept; inside it the result is exactly the
    source, so matched keys are updated, new keys inserted and target keys the
    source lacks deleted. Every source row must lie inside the scope.

    With ``with_action`` the result carries ``_action`` and also holds the
    deleted target rows (tagged ``delete``) so they can be counted; drop them
    with ``where(_action != 'delete')`` to get the next state.
    """
    kept = target.where(~scope | scope.isNull())
    if not with_action:
        return kept.unionByName(source)
    in_scope = target.where(scope)
    src_keys = source.select(*keys).withColumn("_in_s", F.lit(True))
    tgt_keys = in_scope.select(*keys).withColumn("_in_t", F.lit(True))
    src = source.join(tgt_keys, list(keys), "left").select(
        *source.columns, F.when(F.col("_in_t").isNotNull(), F.lit(UPDATE)).otherwise(F.lit(INSERT)).alias("_action"))
    deleted = in_scope.join(src_keys, list(keys), "left_anti").withColumn("_action", F.lit(DELETE))
    return kept.withColumn("_action", F.lit(KEEP)).unionByName(src).unionByName(deleted)


def merge_counts(merged: DataFrame, actions: Sequence[str] = (INSERT, UPDATE)) -> DataFrame:
    """One row counting the rows a merge tagged with each action (column per action, plural)."""
    names = {INSERT: "inserted", UPDATE: "updated", DELETE: "deleted", KEEP: "kept"}
    return merged.agg(*[
        F.count_if(F.col("_action") == F.lit(a)).cast("bigint").alias(names[a]) for a in actions
    ])


def without_action(merged: DataFrame) -> DataFrame:
    """Next state of a merge tagged with actions: deleted rows and the tag dropped."""
    return merged.where(F.col("_action") != F.lit(DELETE)).drop("_action")
