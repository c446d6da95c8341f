"""Denormalized tables for analysts, joining each fact to its dimensions as of the fact date.

Pass all clean snapshot rows for versioned dimensions, and one row per key for the others.
Unmatched foreign keys produce nulls; fact rows are never dropped or duplicated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import order_date
from tiffin.functions.parsing import trim_whitespace
from tiffin.functions.times import as_date, is_weekend
from tiffin.model import registry
from tiffin.model.fields import Source
from tiffin.operators.joins import lookup, lookup_as_of
from tiffin.operators.scd import build_validity_periods

Dimensions = Mapping[Source, DataFrame]

ORDER_LOOKUPS = (
    registry.RESTAURANTS,
    registry.CATEGORIES,
    registry.SEGMENTS,
    registry.REGIONS,
    registry.CITIES,
)
TICKET_LOOKUPS = (
    registry.REGIONS,
    registry.TEAMS,
    registry.REASONS,
    registry.REASON_CATEGORIES,
    registry.PRIORITIES,
    registry.CHANNELS,
)


def _join_dimension(
    df: DataFrame, dimensions: Dimensions, source: Source, *columns: str
) -> DataFrame:
    return lookup(df, dimensions[source].select(source.key, *columns), source.key)


def order_star(
    orders: DataFrame, customers: DataFrame, drivers: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Enrich orders with customer segment, driver vehicle and rating, restaurant and region."""
    # Denormalize the snowflaked dimensions first to save two joins against the orders.
    restaurants = _join_dimension(
        dimensions[registry.RESTAURANTS],
        dimensions,
        registry.CATEGORIES,
        "category_name",
    )
    regions = _join_dimension(
        dimensions[registry.REGIONS], dimensions, registry.CITIES, "city_name"
    )
    segment_history = build_validity_periods(
        customers, "customer_id", segment_id=F.col("segment_id")
    )
    segment_history = _join_dimension(
        segment_history, dimensions, registry.SEGMENTS, "segment_name"
    )
    driver_history = build_validity_periods(
        drivers,
        "driver_id",
        vehicle_type=trim_whitespace("vehicle_type"),
        driver_rating=F.col("rating_avg"),
    )

    enriched = lookup_as_of(orders, segment_history, "customer_id", order_date())
    enriched = lookup_as_of(enriched, driver_history, "driver_id", order_date())
    enriched = lookup(
        enriched,
        restaurants.select("restaurant_id", "restaurant_name", "category_name"),
        "restaurant_id",
    )
    enriched = lookup(
        enriched, regions.select("region_id", "region_name", "city_name"), "region_id"
    )
    return enriched.select(
        "order_id",
        order_date().alias("order_date"),
        is_weekend("order_created_at").alias("is_weekend"),
        F.col("total_amount").alias("order_amount"),
        "segment_id",
        "segment_name",
        "vehicle_type",
        "driver_rating",
        "restaurant_name",
        "category_name",
        "region_name",
        "city_name",
    )


def ticket_star(
    tickets: DataFrame, orders: DataFrame, agents: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Enrich tickets with order amount and region, agent team, reason, priority and channel."""
    reasons = _join_dimension(
        dimensions[registry.REASONS],
        dimensions,
        registry.REASON_CATEGORIES,
        "category_name",
    )
    agent_history = build_validity_periods(
        agents,
        "agent_id",
        team_id=F.col("team_id"),
        skill_level=trim_whitespace("skill_level"),
    )
    agent_history = _join_dimension(
        agent_history, dimensions, registry.TEAMS, "team_name"
    )

    enriched = lookup(
        tickets, orders.select("order_id", "total_amount", "region_id"), "order_id"
    )
    enriched = lookup_as_of(enriched, agent_history, "agent_id", as_date("created_at"))
    enriched = lookup(
        enriched,
        reasons.select("reason_id", "reason_name", "severity_level", "category_name"),
        "reason_id",
    )
    enriched = _join_dimension(enriched, dimensions, registry.REGIONS, "region_name")
    enriched = _join_dimension(
        enriched, dimensions, registry.PRIORITIES, "priority_name"
    )
    enriched = _join_dimension(enriched, dimensions, registry.CHANNELS, "channel_name")
    return enriched.select(
        "ticket_id",
        as_date("created_at").alias("created_date"),
        F.col("total_amount").alias("order_amount"),
        "region_name",
        "skill_level",
        "team_name",
        "reason_name",
        "severity_level",
        F.col("category_name").alias("reason_category_name"),
        "priority_name",
        "channel_name",
        "refund_amount",
    )
