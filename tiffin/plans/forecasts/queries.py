"""Queries that train models on historical facts and score a holdout set of the most recent days."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.learning import breach_risk, delivery_time
from tiffin.learning.attribution import fit_delay_effects
from tiffin.learning.regression import split_by_recency
from tiffin.model.registry import AGENTS, DRIVERS, ORDERS, REASONS, RESTAURANTS, TICKETS
from tiffin.session import materialize, make_scratch_path
from tiffin.sources.raw import RawTables

HELD_OUT_ORDER_DAYS = 3
HELD_OUT_TICKET_DAYS = 4


def delivery_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes of delivery delay attributable to each restaurant and each driver."""
    return fit_delay_effects(RawTables(spark, data_dir).accepted(ORDERS))


def predict_delivery_minutes(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    min_minutes: float = 0,
    max_minutes: float = delivery_time.LONGEST_USUAL_MINUTES,
) -> DataFrame:
    """Train and save a delivery time model, then score orders from the last three days."""
    raw = RawTables(spark, data_dir)
    dimension_dfs = raw.clean(RESTAURANTS), raw.clean(DRIVERS)
    features_df = delivery_time.build_order_features(
        raw.accepted(ORDERS), *dimension_dfs, max_minutes
    )
    train_df, holdout_df = split_by_recency(
        materialize(features_df), "order_date", HELD_OUT_ORDER_DAYS
    )
    model_path = model_dir or make_scratch_path(spark, "delivery-time-model")
    model = delivery_time.train(train_df, model_path, min_minutes, max_minutes)
    return delivery_time.score(model, holdout_df).select(
        "order_id", "actual_minutes", "predicted_minutes"
    )


def predict_ticket_sla_breach(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    min_minutes: float = 0,
    max_minutes: float = breach_risk.OUTLIER_CAP_MINUTES,
) -> DataFrame:
    """Train and save a resolution SLA breach model, then score tickets from the last four days."""
    raw = RawTables(spark, data_dir)
    features_df = breach_risk.build_ticket_features(
        raw.accepted(TICKETS), raw.clean(AGENTS), raw.clean(REASONS)
    )
    train_df, holdout_df = split_by_recency(
        materialize(features_df), "created_date", HELD_OUT_TICKET_DAYS
    )
    model_path = model_dir or make_scratch_path(spark, "breach-risk-model")
    model = breach_risk.train(train_df, model_path, min_minutes, max_minutes)
    return breach_risk.score(model, holdout_df).select(
        "ticket_id", "breached", "breach_risk"
    )
