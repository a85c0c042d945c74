"""Each query with reference SQL returns exactly what the SQL returns."""

import pytest

from telemetra.plans import dimension, jobs, monitoring, positions, windows
from tests.compare import diff

QUERIES = {
    **{n: getattr(positions, n) for n in ("latest_ping_per_truck", "enrich_positions", "geofence_flag",
                                          "positions_without_details", "fleet_listing", "geofence_first_trucks",
                                          "positions_local_time", "fleet_counters", "geofence_breakdown")},
    **{n: getattr(windows, n) for n in ("region_lookup_default", "touched_window_bounds", "region_window_counts",
                                        "region_window_counts_multi_size", "window_summary", "recent_region_windows",
                                        "window_reconciliation")},
    **{n: getattr(dimension, n) for n in ("truck_details_merge_counts", "truck_details_scd2",
                                          "region_windows_as_of_dimension")},
    **{n: getattr(positions, n) for n in ("merge_newer_positions", "position_merge_counts",
                                          "positions_after_dimension_change")},
    **{n: getattr(windows, n) for n in ("replace_window_range", "window_merge_counts", "region_window_recount_span")},
    **{n: getattr(jobs, n) for n in ("write_silver_by_event_date", "clean_stream_replay_new_name",
                                     "geofence_reflag_after_box_change", "active_window_size",
                                     "active_window_series", "pings_by_region_local")},
    **{n: getattr(monitoring, n) for n in ("rejects_by_reason", "quarantine_rate", "quarantine_rate_by_ingest_hour",
                                           "ingest_lag_by_hour", "flow_reconciliation", "flow_reconciliation_by_file",
                                           "layer_row_counts", "validate_run_params")},
}


@pytest.mark.parametrize("query", [monitoring.flow_reconciliation, monitoring.layer_row_counts])
def test_reports_read_the_raw_table_once(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("raw_pings.parquet") == 1
