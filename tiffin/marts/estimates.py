"""Approximate aggregates from fixed-size sketches, for metrics that need a full shuffle to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import order_date
from tiffin.functions.times import seconds_between
from tiffin.marts.quality import SKETCH_BITS
from tiffin.operators.joins import lookup

TRAILING_DAYS = 7
PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog sketch of customers per region and day."""
    return orders.groupBy("region_id", order_date().alias("order_date")).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region and day, and over the trailing week, using only the daily sketches."""

    def estimate_trailing(
        daily: DataFrame, output_column: str, *group_keys: str
    ) -> DataFrame:
        window_ends = F.explode(
            F.sequence("order_date", F.date_add("order_date", TRAILING_DAYS - 1))
        )
        by_window = daily.withColumn("order_date", window_ends).groupBy(
            *group_keys, "order_date"
        )
        return by_window.agg(
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(output_column)
        )

    global_sketches = sketches.groupBy("order_date").agg(
        F.hll_union_agg("customers").alias("customers")
    )
    estimates = sketches.withColumn(
        "customers_day", F.hll_sketch_estimate("customers")
    ).drop("customers")
    estimates = estimates.join(
        estimate_trailing(sketches, "customers_7d", "region_id"),
        ["region_id", "order_date"],
    )
    return lookup(
        estimates, estimate_trailing(global_sketches, "customers_7d_all"), "order_date"
    )


def delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Compute approximate delivery time percentiles per restaurant, in seconds."""
    seconds = seconds_between("order_created_at", "delivered_at")
    quantiles = F.percentile_approx(
        seconds, [percentile / 100 for percentile in PERCENTILES], RANK_ACCURACY
    )
    return orders.groupBy("restaurant_id").agg(
        F.count("*").alias("orders"),
        *(
            quantiles[index].alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )
