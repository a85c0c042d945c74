"""Reference SQL (DuckDB dialect) stating what some queries return.

``_fleet_prefix.sql`` defines the shared steps (typed, classified, clean
pings, latest positions) as common table expressions; each ``<query>.sql``
continues it with its own final SELECT. The input tables are read as views
under their own names. The tests compare each query's result with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``.sql`` file in this package."""
    folder = resources.files(__package__)
    prefix = folder.joinpath("_fleet_prefix.sql").read_text()
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = prefix + "\n" + entry.read_text()
    return out
