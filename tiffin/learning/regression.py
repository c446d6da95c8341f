"""Linear regression on numeric features and categorical features of any cardinality.

Categories are target-encoded as their mean training label, smoothed toward the global mean. The encodings
are stored in a table and joined in, so neither training nor scoring collects them to the driver.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.joins import lookup
from tiffin.storage.files import Folder

# Target-encoding smoothing: each category is treated as having this many extra rows at the global mean.
PRIOR_ROWS = 20
_RIDGE_PENALTY = 1e-3
_EFFECTS_SCHEMA = "feature string, value string, effect double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Regression:
    """A fitted linear regression model with its target encodings.

    Attributes:
        measures: Numeric feature columns. Nulls are allowed; each column gets a missing-value indicator.
        ids: ID or categorical feature columns. Values not seen in training have no effect.
        fallback: The prediction to use if the training set was empty.
    """

    measures: Sequence[str]
    ids: Sequence[str]
    fallback: float
    effects: DataFrame
    linear: LinearRegressionModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        fallback: float,
        folder: str,
    ) -> "Regression":
        """Fit the model to the `label` column and save it to a new folder. Scans the input three times."""
        spark = df.sparkSession
        global_mean = df.agg(F.avg("label")).first()[0]
        categories = df.select(
            "label", *(F.col(name).cast("string") for name in categorical_cols)
        )
        effect = F.sum(F.col("label") - global_mean) / (F.count("*") + PRIOR_ROWS)
        by_category = categories.unpivot(
            "label", list(categorical_cols), "feature", "value"
        ).groupBy("feature", "value")
        by_category.agg(effect.alias("effect")).write.parquet(f"{folder}/effects")

        effects = spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{folder}/effects")
        linear_model = None
        if global_mean is not None:
            features = _with_features(df, numeric_cols, categorical_cols, effects)
            linear_model = LinearRegression(
                solver="normal", regParam=_RIDGE_PENALTY
            ).fit(features)
            linear_model.save(f"{folder}/linear")
        settings = {
            "measures": list(numeric_cols),
            "ids": list(categorical_cols),
            "fallback": fallback,
        }
        Folder(spark, folder).create_text("model.json", json.dumps(settings))
        log.info("The model is saved in %s", folder)
        return cls(**settings, effects=effects, linear=linear_model)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Regression":
        """Load the model that `fit` saved to `folder`."""
        model_folder = Folder(spark, folder)
        return cls(
            **json.loads(model_folder.read_text("model.json")),
            effects=spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{folder}/effects"),
            linear=(
                LinearRegressionModel.load(f"{folder}/linear")
                if model_folder.has("linear")
                else None
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column."""
        if self.linear is None:
            return df.withColumn("prediction", F.lit(self.fallback))
        scored = self.linear.transform(
            _with_features(df, self.measures, self.ids, self.effects)
        )
        return scored.select(*df.columns, "prediction")


def _with_features(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    effects: DataFrame,
) -> DataFrame:
    for name in categorical_cols:
        encodings = effects.filter(F.col("feature") == name).select(
            "value", F.col("effect").alias(f"{name}_effect")
        )
        df = lookup(
            df.withColumn("value", F.col(name).cast("string")), encodings, "value"
        ).drop("value")
    imputed = (
        F.coalesce(name, F.lit(0))
        for name in (*numeric_cols, *(f"{name}_effect" for name in categorical_cols))
    )
    null_indicators = (F.isnull(name) for name in numeric_cols)
    features = F.array(
        *(column.cast("double") for column in (*imputed, *null_indicators))
    )
    return df.withColumn("features", array_to_vector(features))


def split_by_recency(
    df: DataFrame, date_col: str, test_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return a (train, test) split that holds out the latest `test_days` distinct dates."""
    test_dates = (
        df.select(date_col)
        .distinct()
        .orderBy(F.desc(date_col))
        .limit(test_days)
        .collect()
    )
    is_test = F.col(date_col).isin([row[date_col] for row in test_dates])
    return df.filter(~is_test), df.filter(is_test)
