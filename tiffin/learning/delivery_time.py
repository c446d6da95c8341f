"""Predict delivery time from the features available when an order is placed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import DELIVERY_SLA_MINUTES, delivery_minutes, order_date
from tiffin.functions.parsing import trim_whitespace
from tiffin.learning.regression import Regression
from tiffin.operators.joins import lookup_as_of
from tiffin.operators.scd import build_validity_periods

# Longer durations are outliers caused by incidents or data errors.
LONGEST_USUAL_MINUTES = 2 * DELIVERY_SLA_MINUTES

NUMERIC_FEATURES = ("prep_minutes", "driver_on_time_rate")
CATEGORICAL_FEATURES = (
    "restaurant_id",
    "driver_id",
    "region_id",
    "vehicle_type",
    "hour_of_day",
    "day_of_week",
)


def build_order_features(
    orders: DataFrame,
    clean_restaurants: DataFrame,
    clean_drivers: DataFrame,
    max_prep_minutes: float = LONGEST_USUAL_MINUTES,
) -> DataFrame:
    """Build features and `actual_minutes` for each order, joining snapshots as of the order date.

    A restaurant's reported prep time is set to null if it is negative or exceeds `max_prep_minutes`.
    """
    prep_time = F.col("prep_time_avg_min")
    valid_prep_time = F.when(prep_time.between(0, max_prep_minutes), prep_time)
    restaurant_history = build_validity_periods(
        clean_restaurants, "restaurant_id", prep_minutes=valid_prep_time
    )
    driver_history = build_validity_periods(
        clean_drivers,
        "driver_id",
        vehicle_type=trim_whitespace("vehicle_type"),
        driver_on_time_rate=F.col("on_time_rate"),
    )
    enriched = lookup_as_of(orders, restaurant_history, "restaurant_id", order_date())
    enriched = lookup_as_of(enriched, driver_history, "driver_id", order_date())
    features = enriched.withColumns(
        {
            "hour_of_day": F.hour("order_created_at"),
            "day_of_week": F.weekday(order_date()),
        }
    )
    outcome_cols = [
        order_date().alias("order_date"),
        delivery_minutes().alias("actual_minutes"),
    ]
    return features.select(
        "order_id", *outcome_cols, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES
    )


def train(
    features: DataFrame,
    folder: str,
    min_minutes: float = 0,
    max_minutes: float = LONGEST_USUAL_MINUTES,
) -> Regression:
    """Fit the model on delivered orders and save it to `folder`. Reload it with `Regression.load`.

    No orders are excluded. Labels are clipped to [`min_minutes`, `max_minutes`] so that outliers do not skew the fit.
    """
    label = F.greatest(
        F.lit(min_minutes), F.least("actual_minutes", F.lit(max_minutes))
    ).cast("double")
    return Regression.fit(
        features.withColumn("label", label),
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        float(DELIVERY_SLA_MINUTES),
        folder,
    )


def score(model: Regression, features: DataFrame) -> DataFrame:
    """Add a `predicted_minutes` column."""
    return model.predict(features).withColumnRenamed("prediction", "predicted_minutes")
