"""Declared table schemas, and the two schema operators.

Schemas change only by adding columns. Writers name their columns, so a job
built before a column existed keeps working after it is added.

* :func:`conform_to_schema` holds rows to a declared table: names, order,
  types, column comments, NULL for omitted optional columns, and a failure on
  NULL in a required column.
* :func:`add_column_backfill` adds a column if it is absent and fills only
  its NULLs, so repeating it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _field(name: str, dtype: T.DataType, nullable: bool = True, comment: str | None = None) -> T.StructField:
    return T.StructField(name, dtype, nullable, {"comment": comment} if comment else {})


S, D, I, L, B, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()

TRUCK_DETAILS = T.StructType([
    _field("truck_id", S, False, "Truck id, unique"),
    _field("make", S),
    _field("model", S),
    _field("capacity_lbs", I),
    _field("home_depot", S),
    _field("region", S),
    _field("driver", S),
    _field("updated_at", TS, True, "Last time the row was inserted or changed"),
])

TRUCK_ATTRIBUTES = ["make", "model", "capacity_lbs", "home_depot", "region", "driver"]

BRONZE_PINGS = T.StructType([
    _field("truck_id", S),
    _field("latitude", S),
    _field("longitude", S),
    _field("event_ts", S),
    _field("_rescued_data", S, True, "JSON object of unexpected payload fields"),
    _field("_source_file", S, True, "Landed file the row came from"),
    _field("_ingested_at", TS, True, "When the file was ingested"),
])

SILVER_PINGS = T.StructType([
    _field("truck_id", S, False),
    _field("event_ts", TS, False),
    _field("latitude", D, False),
    _field("longitude", D, False),
    _field("_source_file", S),
    _field("_ingested_at", TS),
    _field("_processed_at", TS),
])

QUARANTINE_PINGS = T.StructType(
    list(BRONZE_PINGS.fields)
    + [_field("reason", S, True, "First validation rule the row fails"), _field("_quarantined_at", TS)]
)

GOLD_TRUCK_POSITION = T.StructType([
    _field("truck_id", S, False),
    _field("event_ts", TS),
    _field("latitude", D),
    _field("longitude", D),
    _field("make", S),
    _field("model", S),
    _field("capacity_lbs", I),
    _field("home_depot", S),
    _field("region", S),
    _field("driver", S),
    _field("updated_at", TS),
    _field("in_geofence", B, True, "Latest position inside the configured geofence box, edges included"),
])

POSITION_LOG = T.StructType([
    _field("truck_id", S),
    _field("event_ts", TS),
    _field("latitude", D),
    _field("longitude", D),
    _field("in_geofence", B, True, "Inside the geofence box of the job that logged the row"),
    _field("_ingested_at", TS),
])

SILENCE_ALERTS = T.StructType([
    _field("truck_id", S),
    _field("last_event_ts", TS, True, "The last news before the silence"),
    _field("latitude", D),
    _field("longitude", D),
    _field("alert_at", TS, True, "When the silence had lasted long enough"),
])

GOLD_REGION_PINGS = T.StructType([
    _field("window_minutes", I, False),
    _field("window_start", TS, False),
    _field("window_end", TS, False),
    _field("region", S, False),
    _field("pings", L, False),
    _field("trucks", L, False, "Distinct trucks in the window; not additive across windows"),
    _field("updated_at", TS),
])

TRUCK_ROSTER = T.StructType([f for f in TRUCK_DETAILS.fields if f.name != "updated_at"])

PING_LINES = T.StructType([
    _field("source_file", S),
    _field("line_no", I),
    _field("line", S),
    _field("landed_at", TS),
])


WINDOW_CHANGES = T.StructType([
    _field("state", L, False, "Number of the windows table's state that the change led to"),
    _field("window_minutes", I, False),
    _field("window_start", TS, False),
    _field("region", S, False),
    _field("pings_before", L, True, "NULL when the row is new"),
    _field("trucks_before", L),
    _field("pings_after", L, True, "NULL when the row was deleted"),
    _field("trucks_after", L),
])


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Hold ``df`` to ``schema``.

    Columns come out in the declared order and types with their comments;
    undeclared columns are dropped; a declared optional column the input lacks
    is NULL. A NULL in a required column raises an error when the plan runs,
    which aborts the write job before it commits, so nothing is written.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name).cast(f.dataType)
        elif f.nullable:
            c = F.lit(None).cast(f.dataType)
        else:
            raise ValueError(f"required column {f.name!r} is missing")
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name, metadata=dict(f.metadata)))
    return df.select(*cols)


def add_column_backfill(df: DataFrame, name: str, fill: Column, dtype: T.DataType | None = None) -> DataFrame:
    """Add ``name`` if it is absent, then set it to ``fill`` only where it is NULL.

    A value already set is never overwritten, so repeating the step is a no-op.
    """
    if name not in df.columns:
        dtype = dtype or T.NullType()
        df = df.withColumn(name, F.lit(None).cast(dtype))
    return df.withColumn(name, F.coalesce(F.col(name), fill))
