"""Build and extend the date dimension."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.times import date_id, is_weekend

HORIZON_YEARS = 5


def horizon_end_date(day: date) -> date:
    """Return the date `HORIZON_YEARS` after `day`, capped at `date.max`. 29 February becomes the 28th."""
    if day.year + HORIZON_YEARS > date.max.year:
        return date.max
    day_of_month = 28 if (day.month, day.day) == (2, 29) else day.day
    return date(day.year + HORIZON_YEARS, day.month, day_of_month)


def get_extension_range(
    current_end: date | None, batch_dates: Iterable[date]
) -> tuple[date, date] | None:
    """Return the inclusive date range to append to a calendar ending on `current_end`, or None if not needed.

    Only a batch date past the end of the calendar extends it, up to that batch's horizon end date.
    """
    batch_dates = sorted(batch_dates)
    new_end = current_end
    for batch_date in batch_dates:
        if new_end is None or batch_date > new_end:
            new_end = horizon_end_date(batch_date)
    if new_end == current_end:
        return None
    return (current_end + timedelta(days=1) if current_end else batch_dates[0]), new_end


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one date dimension row for each day from `start_date` to `end_date`, inclusive."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return offsets_df.select(
        date_id(day).alias("date_id"),
        day.alias("full_date"),
        F.date_format(day, "EEEE").alias("day_of_week"),
        F.dayofmonth(day).alias("day_of_month"),
        F.weekofyear(day).alias("week"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.year(day).alias("year"),
        is_weekend(day).alias("is_weekend"),
    )
