"""Column expressions shared by the models.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from bazaar.functions.columns import (
    TIMESTAMP_TEXT,
    cents_to_units,
    clean_city,
    clean_state,
    delivery_days,
    exact_mean,
    is_late_delivery,
    line_total,
    month_label,
    parse_decimal,
    parse_int,
    parse_money,
    parse_timestamp,
    rounded_pct,
    spend_segment,
    trim_spaces,
    week_start,
    whole_days_between,
)

__all__ = [
    "TIMESTAMP_TEXT",
    "cents_to_units",
    "clean_city",
    "clean_state",
    "delivery_days",
    "exact_mean",
    "is_late_delivery",
    "line_total",
    "month_label",
    "parse_decimal",
    "parse_int",
    "parse_money",
    "parse_timestamp",
    "rounded_pct",
    "spend_segment",
    "trim_spaces",
    "week_start",
    "whole_days_between",
]
