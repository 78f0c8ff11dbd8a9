"""Scalar column functions (parsing, dates, labels, bins, rounding)."""

from cleanlens.functions.scalars import (
    DAY_NAMES,
    bin_values,
    day_name,
    day_order,
    days_between,
    hours_to_hhmm,
    label_by_rules,
    map_codes,
    minutes_between,
    normalise_text,
    parse_currency,
    parse_date,
    parse_timestamp,
    ratio,
    round_half_even,
    round_half_up,
    round_value,
    row_sum,
    time_features,
    to_int_lenient,
    trim_space,
    truncate_text,
    yes_no_flag,
)

__all__ = [
    "DAY_NAMES",
    "bin_values",
    "day_name",
    "day_order",
    "days_between",
    "hours_to_hhmm",
    "label_by_rules",
    "map_codes",
    "minutes_between",
    "normalise_text",
    "parse_currency",
    "parse_date",
    "parse_timestamp",
    "ratio",
    "round_half_even",
    "round_half_up",
    "round_value",
    "row_sum",
    "time_features",
    "to_int_lenient",
    "trim_space",
    "truncate_text",
    "yes_no_flag",
]
