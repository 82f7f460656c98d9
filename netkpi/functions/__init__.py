"""Column expressions: week keys, calendar decoding, label mapping and display rounding."""

from netkpi.functions.labels import network_indicator, complaint_technology, fault_count_columns
from netkpi.functions.measures import merge_counts, round_measure, zero_fill
from netkpi.functions.weeks import (
    calendar_week,
    first_day_of_week_key,
    month_labels,
    split_yearweek,
    week_start,
    yearweek_key,
)

__all__ = [
    "calendar_week",
    "complaint_technology",
    "fault_count_columns",
    "first_day_of_week_key",
    "merge_counts",
    "month_labels",
    "network_indicator",
    "round_measure",
    "split_yearweek",
    "week_start",
    "yearweek_key",
    "zero_fill",
]
