"""Region window counts: pings and distinct trucks per region per tumbling window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_date, window_end, window_start
from telemetra.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_with_default

UNKNOWN_REGION = "unknown"
WINDOW_COLUMNS = ["window_minutes", "window_start", "window_end", "region", "pings", "trucks"]


def time_range_filter(df: DataFrame, lo, hi, ts: str = "event_ts") -> DataFrame:
    """Rows with ``lo <= ts < hi``. Literal bounds reach the Parquet scan as pushed filters."""
    return df.where((F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi)))


def region_lookup(pings: DataFrame, dim: DataFrame, key: str = "truck_id",
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each ping with its truck's region, or 'unknown' without a dimension row or region."""
    return lookup_with_default(pings, dim, key, "region", UNKNOWN_REGION, max_broadcast_rows)


def touched_window_bounds(df: DataFrame, minutes: int, ts: str = "event_ts",
                          group: Sequence[str] = ()) -> DataFrame:
    """Earliest window start (``lo``) and latest window end (``hi``) the rows touch.

    Without ``group`` this is one row; an empty input gives NULL bounds.
    """
    agg = [F.min(F.col(ts)).alias("_lo_ts"), F.max(F.col(ts)).alias("_hi_ts")]
    grouped = df.groupBy(*group).agg(*agg) if group else df.agg(*agg)
    return grouped.select(
        *group,
        window_start("_lo_ts", minutes).alias("lo"),
        window_end(window_start("_hi_ts", minutes), minutes).alias("hi"),
    )


def _per_truck_window(pings: DataFrame, minutes: int, ts: str) -> DataFrame:
    return (pings.select(window_start(ts, minutes).alias("window_start"), "truck_id")
            .groupBy("window_start", "truck_id").agg(F.count(F.lit(1)).alias("pings")))


def _finish(per_region: DataFrame, minutes: int) -> DataFrame:
    return per_region.select(
        F.lit(minutes).cast("int").alias("window_minutes"),
        "window_start",
        window_end("window_start", minutes).alias("window_end"),
        "region", "pings", "trucks",
    )


def region_window_counts(pings: DataFrame, dim: DataFrame, minutes: int, ts: str = "event_ts",
                         max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Pings and exact distinct trucks per (window, region) for one window size.

    Pings are first combined per (window, truck), so the region lookup joins
    one row per truck and window instead of one per ping and a truck sending
    every second weighs no more than any other. A truck has one region, so
    distinct trucks are the (window, truck) rows of a region. Empty windows
    have no row.
    """
    return count_truck_windows(_per_truck_window(pings, minutes, ts), dim, minutes, max_broadcast_rows)


def count_truck_windows(per_truck: DataFrame, dim: DataFrame, minutes: int, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """:func:`region_window_counts` from pings that were combined before: one row per window_start and truck_id with pings."""
    located = region_lookup(per_truck, dim, max_broadcast_rows=max_broadcast_rows)
    per_region = located.groupBy("window_start", "region").agg(
        F.sum("pings").alias("pings"), F.count(F.lit(1)).alias("trucks"))
    return _finish(per_region, minutes)


def region_window_counts_approx(pings: DataFrame, dim: DataFrame, minutes: int, ts: str = "event_ts",
                                rsd: float = 0.01, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """As :func:`region_window_counts` with a HyperLogLog++ distinct-truck estimate.

    The sketch has fixed size per group, which suits a stream or a count too
    large to hold exact sets; the estimate is capped at the exact ping count.
    """
    located = region_lookup(pings.select(window_start(ts, minutes).alias("window_start"), "truck_id"),
                            dim, max_broadcast_rows=max_broadcast_rows)
    per_region = located.groupBy("window_start", "region").agg(
        F.count(F.lit(1)).alias("pings"), F.approx_count_distinct("truck_id", rsd).alias("trucks"))
    per_region = per_region.withColumn("trucks", F.least("trucks", "pings"))
    return _finish(per_region, minutes)


def region_window_counts_multi(pings: DataFrame, dim: DataFrame, sizes: Sequence[int], ts: str = "event_ts",
                               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Counts for several window sizes in one pass over the pings.

    When every size is a multiple of the smallest, pings are combined once per
    (finest window, truck) and coarser sizes are rolled up from that; otherwise
    each size is counted from the pings. Each size is grouped by itself, so a
    task holds the trucks of one size at a time, not of all.
    """
    sizes = sorted(set(int(s) for s in sizes))
    finest = sizes[0]
    if all(s % finest == 0 for s in sizes):
        base = _per_truck_window(pings, finest, ts)
        parts = [count_truck_windows(base, dim, finest, max_broadcast_rows)]
        for s in sizes[1:]:
            coarser = base.groupBy(window_start("window_start", s).alias("window_start"), "truck_id").agg(F.sum("pings").alias("pings"))
            parts.append(count_truck_windows(coarser, dim, s, max_broadcast_rows))
    else:
        parts = [region_window_counts(pings, dim, s, ts, max_broadcast_rows) for s in sizes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recount_spans(pings: DataFrame, dim: DataFrame, sizes: Sequence[int], batch: str = "ingest_date") -> DataFrame:
    """What each batch of a window stream costs: the partitions that it rewrites, and the rows in them.

    ``pings`` has truck_id, event_ts and its batch; batches run in ascending
    order. For each batch, window size and UTC date of the windows: the rows and
    pings that are recounted, and the rows around them that are only carried
    over. It is worked out from one row per batch, window and region, without
    running any batch.
    """
    parts = []
    for minutes in sizes:
        per_truck = pings.select(batch, window_start("event_ts", minutes).alias("window_start"), "truck_id").groupBy(
            batch, "window_start", "truck_id").agg(F.count(F.lit(1)).alias("pings"))
        cells = region_lookup(per_truck, dim).groupBy("window_start", "region", batch).agg(F.sum("pings").alias("pings"))
        parts.append(cells.select(F.lit(minutes).cast("int").alias("window_minutes"), "window_start", "region", F.col(batch).alias("since"), "pings"))
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    first = F.row_number().over(Window.partitionBy("window_minutes", "window_start", "region").orderBy("since")) == 1
    cells = cells.withColumns({"is_new": first, "window_date": utc_date("window_start")}).checkpoint()
    # One row per batch and size: bounded by the number of batches.
    spans = cells.groupBy("window_minutes", F.col("since").alias(batch)).agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    touched = cells.join(F.broadcast(spans), "window_minutes").where(
        (F.col("since") <= F.col(batch)) & F.col("window_date").between(utc_date("lo"), utc_date("hi")))
    inside = F.col("window_start").between(F.col("lo"), F.col("hi"))
    counted = touched.groupBy(batch, "window_minutes", "window_date").agg(
        F.count_if(inside & F.col("is_new")).alias("recounted_rows"), F.coalesce(F.sum(F.when(inside, F.col("pings"))), F.lit(0)).alias("recounted_pings"),
        F.count_if(~inside & F.col("is_new")).alias("carried_rows"))
    return counted.where("recounted_rows > 0")


def with_updated_at(df: DataFrame, now: Column | None = None) -> DataFrame:
    return df.withColumn("updated_at", now if now is not None else F.current_timestamp())
