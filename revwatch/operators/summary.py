"""Windowed alert aggregates: total count, counts by colour and maximum sensor values."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from revwatch.functions.clock import instant_to_ntz

COUNTED_COLORS = ("Black", "White", "Silver")
SUMMARY_WINDOW = "1 minute"

_MAX_COLUMNS = {"maximum_speed": "speed", "maximum_gear": "gear", "maximum_rpm": "rpm"}


def _color_columns(colors: Sequence[str]) -> dict[str, str]:
    columns = {
        "num_of_" + re.sub(r"[^a-z0-9]", "_", color.lower()): color for color in colors
    }
    if len(columns) < len(colors) or "num_of_rows" in columns:
        raise ValueError(f"the colours {list(colors)} don't give distinct column names")
    return columns


def summary_schema(colors: Sequence[str] = COUNTED_COLORS) -> str:
    """Return the DDL schema of the `summarize_alerts` output for the given colours."""
    count_fields = [f"{name} long" for name in ("num_of_rows", *_color_columns(colors))]
    max_fields = [f"{name} int" for name in _MAX_COLUMNS]
    return ", ".join(
        [
            "window_start timestamp_ntz",
            "window_end timestamp_ntz",
            *count_fields,
            *max_fields,
        ]
    )


def summarize_alerts(
    alerts: DataFrame,
    time_col: str,
    window_duration: str = SUMMARY_WINDOW,
    colors: Sequence[str] = COUNTED_COLORS,
    weight: Column | None = None,
) -> DataFrame:
    """Aggregate batch or streaming alerts into one row per non-empty tumbling window on `time_col`.

    Colours must match exactly, and each maximum is computed independently. Each row counts `weight`
    times (default 1). Partial aggregation before the shuffle means a high-volume window costs no
    more than a low-volume one.
    """
    weight = F.lit(1) if weight is None else weight
    color_counts = [
        F.sum(F.when(F.col("color_name") == color, weight).otherwise(0)).alias(name)
        for name, color in _color_columns(colors).items()
    ]
    maxima = [F.max(sensor).alias(name) for name, sensor in _MAX_COLUMNS.items()]
    grouped = alerts.groupBy(F.window(time_col, window_duration))
    return flatten_window(
        grouped.agg(F.sum(weight).alias("num_of_rows"), *color_counts, *maxima)
    )


def flatten_window(windowed: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end` columns in UTC."""
    start = F.col("window.start")
    end = F.col("window.end")
    if windowed.schema["window"].dataType["start"].dataType == TimestampType():
        start = instant_to_ntz(start)
        end = instant_to_ntz(end)
    return windowed.select(
        start.alias("window_start"), end.alias("window_end"), "*"
    ).drop("window")


def grand_total(summary: DataFrame) -> DataFrame:
    """Roll up all windows of a summary into one row of total counts and overall maxima."""
    count_cols = [name for name in summary.columns if name.startswith("num_of_")]
    return summary.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
        *(F.max(name).alias(name) for name in _MAX_COLUMNS),
    )
