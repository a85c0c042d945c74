"""Column expressions shared by the operators."""

from telemetra.functions.geo import Box, in_box, parse_box
from telemetra.functions.parsing import parse_coordinate, parse_event_time
from telemetra.functions.rules import PING_RULES, first_failed_rule, ping_rules
from telemetra.functions.timecols import (
    hour_start,
    local_wall_clock,
    utc_date,
    window_end,
    window_start,
)

__all__ = [
    "Box",
    "PING_RULES",
    "first_failed_rule",
    "hour_start",
    "in_box",
    "local_wall_clock",
    "parse_box",
    "parse_coordinate",
    "parse_event_time",
    "ping_rules",
    "utc_date",
    "window_end",
    "window_start",
]
