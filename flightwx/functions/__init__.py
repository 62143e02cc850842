"""Column-level building blocks: scalar functions and aggregate expressions."""

from flightwx.functions.aggregates import count_if, delay_stats, mode_counting_null, rounded_mean
from flightwx.functions.columns import (
    file_stamp_time,
    folder_stamp,
    local_to_utc,
    minutes_between,
    normalized_status,
    on_slot_grid,
    primary_condition,
    seconds_between,
    shift_fixed_offset,
    snapshot_stamp,
    snapshot_time,
    time_slot,
    value_or_zero,
    wall_clock_date,
)

__all__ = [
    "count_if", "delay_stats", "file_stamp_time", "folder_stamp", "local_to_utc",
    "minutes_between", "mode_counting_null", "normalized_status", "on_slot_grid",
    "primary_condition", "rounded_mean", "seconds_between", "shift_fixed_offset",
    "snapshot_stamp", "snapshot_time", "time_slot", "value_or_zero", "wall_clock_date",
]
