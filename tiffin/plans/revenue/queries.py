"""Queries that report on revenue, refunds and customer activity."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.marts import complaints, estimates, revenue
from tiffin.model.registry import (
    CUSTOMERS,
    ORDERS,
    REASONS,
    REGIONS,
    RESTAURANTS,
    TICKETS,
)
from tiffin.model.tables import CUSTOMER_SKETCHES
from tiffin.operators.rules import RELAXED_RULES
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Warehouse


def revenue_by_city_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per day and region, with region and city subtotals and a grand total."""
    raw = RawTables(spark, data_dir)
    return revenue.by_city_region_day(raw.accepted(ORDERS), raw.accepted(REGIONS))


def revenue_by_segment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer segment as of order time and by restaurant category."""
    raw = RawTables(spark, data_dir)
    return revenue.by_segment_category(
        raw.accepted(ORDERS), raw.clean(CUSTOMERS), raw.accepted(RESTAURANTS)
    )


def restaurant_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's daily revenue net of refunds."""
    raw = RawTables(spark, data_dir)
    return complaints.net_revenue(raw.accepted(ORDERS), raw.accepted(TICKETS))


def refunds_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the refunds paid for each complaint reason with its typical refund percentage."""
    raw = RawTables(spark, data_dir)
    return complaints.refunds_by_reason(
        raw.accepted(ORDERS), raw.accepted(TICKETS), raw.accepted(REASONS)
    )


def top_restaurants_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten restaurants by revenue per city and week."""
    raw = RawTables(spark, data_dir)
    return revenue.top_restaurants(
        raw.accepted(ORDERS), raw.accepted(REGIONS), raw.accepted(RESTAURANTS)
    )


def revenue_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per region, with a running total and weekly comparisons."""
    return revenue.trend_by_region(RawTables(spark, data_dir).accepted(ORDERS))


def customer_repeat_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cohorts by first order date, and track how many order again."""
    return revenue.repeat_cohorts(RawTables(spark, data_dir).accepted(ORDERS))


def cancellations_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancelled and refunded orders, which the strict rules reject for having no delivery time."""
    return revenue.cancellations(
        RawTables(spark, data_dir).accepted(ORDERS, RELAXED_RULES)
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily customer sketches per region, and use them to estimate daily and trailing-week active customers."""
    warehouse = Warehouse(spark, root)
    sketches_df = estimates.customer_sketches(
        RawTables(spark, data_dir).accepted(ORDERS)
    )
    snapshot = warehouse.publish(
        warehouse.snapshot().replacing(CUSTOMER_SKETCHES, sketches_df)
    )
    return estimates.active_customers(snapshot.read(CUSTOMER_SKETCHES))
