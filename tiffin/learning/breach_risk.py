"""Score a new ticket's risk of breaching its resolution SLA.

The model predicts log resolution time, so it learns from every training ticket rather than only
the few breaches. The risk is the probability that a log-logistic resolution time centred on that
prediction exceeds the time the SLA allows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import RESOLUTION_SLA_MINUTES, resolution_breached
from tiffin.functions.times import as_date, seconds_between
from tiffin.learning.regression import Regression
from tiffin.operators.joins import lookup_as_of
from tiffin.operators.scd import build_validity_periods

# Longer resolution times are outliers caused by forgotten tickets.
OUTLIER_CAP_MINUTES = 120
# Scale of the log-logistic distribution: half of all resolution times are within a third of the prediction.
SPREAD = 0.26

NUMERIC_FEATURES = (
    "log_allowed",
    "log_handle_time",
    "resolution_rate",
    "severity_level",
)
CATEGORICAL_FEATURES = ("agent_id", "reason_id", "channel_id")


def _log_minutes(minutes: Column) -> Column:
    return F.log(F.when(minutes < 1, 1.0).otherwise(minutes.cast("double")))


def build_ticket_features(
    tickets: DataFrame, clean_agents: DataFrame, clean_reasons: DataFrame
) -> DataFrame:
    """Build features and outcomes for each ticket, joining snapshots as of its creation date."""
    created_date = as_date("created_at")
    agent_history = build_validity_periods(
        clean_agents,
        "agent_id",
        log_handle_time=_log_minutes(F.col("avg_handle_time_min")),
        resolution_rate=F.col("resolution_rate"),
    )
    severity_history = build_validity_periods(
        clean_reasons, "reason_id", severity_level=F.col("severity_level")
    )
    enriched = lookup_as_of(
        lookup_as_of(tickets, agent_history, "agent_id", created_date),
        severity_history,
        "reason_id",
        created_date,
    )
    log_allowed = _log_minutes(seconds_between("created_at", "sla_resolve_due_at") / 60)
    return enriched.withColumn("log_allowed", log_allowed).select(
        "ticket_id",
        created_date.alias("created_date"),
        (seconds_between("created_at", "resolved_at") / 60).alias("actual_minutes"),
        resolution_breached().alias("breached"),
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    )


def train(
    features: DataFrame,
    folder: str,
    min_minutes: float = 0,
    max_minutes: float = OUTLIER_CAP_MINUTES,
) -> Regression:
    """Fit the model on resolved tickets and save it to `folder`. Reload it with `Regression.load`.

    Resolution times are capped at `max_minutes` so that outliers do not skew the fit. Tickets that took
    `min_minutes` or less have invalid timestamps and are excluded; pass negative infinity to include them.
    """
    label = _log_minutes(F.least("actual_minutes", F.lit(max_minutes)))
    train_df = features.filter(F.col("actual_minutes") > min_minutes).withColumn(
        "label", label
    )
    return Regression.fit(
        train_df,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        math.log(RESOLUTION_SLA_MINUTES),
        folder,
    )


def score(model: Regression, features: DataFrame) -> DataFrame:
    """Add a `breach_risk` column with the probability of an SLA breach, from 0 to 1."""
    log_margin = F.col("log_allowed") - F.col("prediction")
    return (
        model.predict(features)
        .withColumn("breach_risk", 1 / (1 + F.exp(log_margin / SPREAD)))
        .drop("prediction")
    )
