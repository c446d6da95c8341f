"""Aggregations for live monitoring. The order aggregations support both streaming and batch DataFrames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.measures import (
    delivered_on_time,
    delivery_minutes,
    sum_money,
    safe_divide,
)
from tiffin.functions.times import hours_interval, start_of_hour, hours_between
from tiffin.model.fields import FOLDER_HOUR
from tiffin.operators.frames import repeat_rows

# Allowed lateness, measured from the window start. Orders that arrive later are counted but excluded from revenue.
REVENUE_OPEN_HOURS = 24

# Alert when at least half of a region's orders in a window are delivered late, given a minimum sample size.
DELIVERY_WINDOW_HOURS = 3
MIN_ORDERS = 5

# Flag a spike when an hour's rejection rate is at least 25% and at least twice the trailing baseline.
BASELINE_HOURS = 24
MIN_ROWS = 10


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate revenue by region and order hour, counting orders beyond the allowed lateness separately."""
    window_start = start_of_hour("order_created_at")
    arrived_in_time = F.col(FOLDER_HOUR) <= window_start + hours_interval(
        REVENUE_OPEN_HOURS
    )
    return orders.groupBy(window_start.alias("window_start"), "region_id").agg(
        F.count_if(arrived_in_time).alias("orders"),
        sum_money(F.when(arrived_in_time, F.col("total_amount"))).alias("revenue"),
        F.count_if(~arrived_in_time).alias("too_late_orders"),
    )


def delivery_windows(orders: DataFrame) -> DataFrame:
    """Count late deliveries per region over windows that slide hourly, and flag alerts in `is_raised`."""
    hour = start_of_hour("order_created_at")
    window_starts = F.explode(
        F.array(
            *(hour - hours_interval(offset) for offset in range(DELIVERY_WINDOW_HOURS))
        )
    )
    order_count = F.count("*")
    late_count = F.count_if(~delivered_on_time())
    return (
        orders.withColumn("window_start", window_starts)
        .groupBy("region_id", "window_start")
        .agg(
            (F.col("window_start") + hours_interval(DELIVERY_WINDOW_HOURS)).alias(
                "window_end"
            ),
            order_count.alias("orders"),
            late_count.alias("late_orders"),
            safe_divide(late_count, order_count).alias("late_rate"),
            F.max(delivery_minutes()).alias("worst_minutes"),
            ((order_count >= MIN_ORDERS) & (late_count * 2 >= order_count)).alias(
                "is_raised"
            ),
        )
    )


def quality_alerts(counts: DataFrame) -> DataFrame:
    """Detect hours with no data or a rejection spike from `rows_in` and `rows_rejected` per source and `hour_start`."""
    source_window = Window.partitionBy("source").orderBy("hour_start")
    hours_to_next = F.coalesce(
        hours_between("hour_start", F.lead("hour_start").over(source_window)), F.lit(1)
    )
    expanded = repeat_rows(
        counts.withColumn("span", hours_to_next), F.col("span"), "offset"
    )
    gap_filled = expanded.select(
        "source",
        (F.col("hour_start") + hours_interval(1) * F.col("offset")).alias("hour_start"),
        *(
            F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("rows_in", "rows_rejected")
        ),
    )

    lookback = source_window.rowsBetween(-BASELINE_HOURS, -1)
    total = F.col("rows_in")
    rejected = F.col("rows_rejected")
    # Compare rates by cross-multiplying, using decimals to avoid rounding or overflow on large counts.
    baseline_total, baseline_rejected = (
        F.sum(col).over(lookback).cast("decimal(17,0)") for col in (total, rejected)
    )
    is_anomalous = F.coalesce(
        rejected * baseline_total >= total * baseline_rejected * 2, F.lit(True)
    )
    is_spike = (total >= MIN_ROWS) & (rejected * 4 >= total) & is_anomalous
    flagged = gap_filled.select(
        "source",
        "hour_start",
        F.when(total == 0, "no_data").when(is_spike, "reject_spike").alias("alert"),
        total,
        rejected,
        safe_divide(baseline_rejected, baseline_total).alias("baseline_rate"),
    )
    return flagged.filter(F.isnotnull("alert"))
