"""Where a fleet deployment keeps its tables and checkpoints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from telemetra import schemas

SILVER_STORED = T.StructType(list(schemas.SILVER_PINGS.fields) + [T.StructField("event_date", T.DateType())])
WINDOWS_STORED = T.StructType(list(schemas.GOLD_REGION_PINGS.fields) + [T.StructField("window_date", T.DateType())])


@dataclass(frozen=True)
class FleetLayout:
    """Table and checkpoint locations under one root folder (one per environment)."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def bronze(self) -> str:
        return f"{self.root}/tables/bronze_pings"

    @property
    def silver(self) -> str:
        return f"{self.root}/tables/silver_pings"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/tables/silver_pings_quarantine"

    @property
    def positions(self) -> str:
        return f"{self.root}/tables/gold_truck_position"

    @property
    def windows(self) -> str:
        return f"{self.root}/tables/gold_region_pings"

    @property
    def truck_details(self) -> str:
        return f"{self.root}/tables/truck_details"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"
