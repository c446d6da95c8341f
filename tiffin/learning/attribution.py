"""Estimate how many minutes each restaurant and each driver adds to a delivery.

The model is: duration = overall mean + restaurant effect + driver effect, fitted by ridge regression.
Its normal equations have one unknown per party and are solved by conjugate gradients with a diagonal
preconditioner. Parties and edges stay in DataFrames; each iteration collects only a few aggregates.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tiffin.functions.measures import delivery_minutes
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.session import materialize

# Regularisation strength: each effect shrinks toward zero as if the party had this many extra average orders.
PRIOR_ORDERS = 10
TOLERANCE_MINUTES = 0.009
MAX_ITERATIONS = 500

_PARTY_KEY = ["is_driver", "party_id"]
_SOLVER_STATE_COLUMNS = ("orders", "effect", "residual", "direction")


def fit_delay_effects(
    orders: DataFrame,
    prior_orders: int = PRIOR_ORDERS,
    tolerance: float = TOLERANCE_MINUTES,
) -> DataFrame:
    """Fit the delay effects and return one row per restaurant and per driver.

    The solver converges when no effect would change by more than `tolerance` if refitted on its own.
    """
    edges = _build_edges(orders)
    mean_minutes = edges.agg(F.sum("minutes") / F.sum("orders")).first()[0]
    effect, residual, direction, product = map(
        F.col, ("effect", "residual", "direction", "product")
    )
    diagonal = F.col("orders") + prior_orders

    parties = edges.groupBy(*_PARTY_KEY).agg(
        F.sum("orders").alias("orders"),
        F.lit(0.0).alias("effect"),
        F.sum(F.col("minutes") - F.col("orders") * mean_minutes).alias("residual"),
    )
    parties = parties.withColumn("direction", residual / diagonal)
    for _ in range(MAX_ITERATIONS):
        observation = Observation()
        parties = materialize(
            _with_matrix_vector_product(parties, edges, prior_orders).observe(
                observation,
                F.max(F.abs(residual) / diagonal).alias("worst"),
                F.sum(residual * residual / diagonal).alias("error"),
                F.sum(direction * product).alias("curvature"),
                F.sum(residual * product / diagonal).alias("mixed"),
                F.sum(product * product / diagonal).alias("squared"),
            )
        )
        metrics = observation.get
        if (metrics.get("worst") or 0.0) <= tolerance:
            party_kind = (
                F.when(F.col("is_driver"), "driver")
                .otherwise("restaurant")
                .alias("party_kind")
            )
            return parties.select(
                party_kind, "party_id", "orders", effect.alias("effect_minutes")
            )

        step_size = metrics["error"] / metrics["curvature"]
        # Derive the next error from the observed metrics to avoid a second pass.
        next_error = (
            metrics["error"]
            - 2 * step_size * metrics["mixed"]
            + step_size**2 * metrics["squared"]
        )
        next_residual = residual - product * step_size
        parties = parties.withColumns(
            {
                "effect": effect + direction * step_size,
                "residual": next_residual,
                "direction": next_residual / diagonal
                + direction * (next_error / metrics["error"]),
            }
        )
    raise ArithmeticError(f"The effects did not settle within {MAX_ITERATIONS} steps")


def _build_edges(orders: DataFrame) -> DataFrame:
    """Aggregate order counts and minutes per restaurant-driver pair, emitting one edge in each direction."""
    pairs = orders.groupBy("restaurant_id", "driver_id").agg(
        F.count("*").alias("orders"),
        F.sum(delivery_minutes().cast("double")).alias("minutes"),
    )
    directed_edges = [
        F.struct(
            F.lit(is_driver).alias("is_driver"),
            F.col(src).alias("party_id"),
            F.col(dst).alias("partner_id"),
        )
        for is_driver, src, dst in (
            (False, "restaurant_id", "driver_id"),
            (True, "driver_id", "restaurant_id"),
        )
    ]
    return materialize(pairs).select(
        "orders", "minutes", F.inline(F.array(*directed_edges))
    )


def _with_matrix_vector_product(
    parties: DataFrame, edges: DataFrame, prior_orders: int
) -> DataFrame:
    """Add a `product` column: the system matrix multiplied by the search direction."""
    off_diagonal_terms = lookup(
        edges, parties.select(*_PARTY_KEY, "direction"), _PARTY_KEY, "inner"
    ).select(
        (~F.col("is_driver")).alias("is_driver"),
        F.col("partner_id").alias("party_id"),
        (F.col("orders") * F.col("direction")).alias("product"),
    )
    diagonal_terms = parties.withColumn(
        "product", (F.col("orders") + prior_orders) * F.col("direction")
    )
    return (
        union_all([diagonal_terms, off_diagonal_terms])
        .groupBy(*_PARTY_KEY)
        .agg(*(F.sum(name).alias(name) for name in (*_SOLVER_STATE_COLUMNS, "product")))
    )
