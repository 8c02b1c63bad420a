"""Shared model utilities: training, model persistence and evaluation metric logging."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from skyledger.functions.clocks import clock_minutes, day_of_week
from skyledger.functions.expressions import named_columns
from skyledger.operators.frames import create_local_df
from skyledger.operators.scratch import materialize_with_metrics
from skyledger.sources.filesystem import WorkFolder
from skyledger.warehouse import layout
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.tables import TableSpec

log = logging.getLogger(__name__)

MODEL_QUALITY = TableSpec(
    "meta",
    "model_quality",
    f"model string, metric string, value double, baseline double, {layout.PROCESSED_COLUMN_DDL}",
)

# Categorical features derived from the schedule alone, cast to strings.
DEPARTURE_HOUR = f"string({clock_minutes('scheduled_dep_tm')} div 60)"
WEEKDAY = f"string({day_of_week('flight_dt')})"

_NUM_HASHED_FEATURES = 2**13
# L2 penalty, measured in flights: a category needs several times this many to have much effect.
_PRIOR_WEIGHT = 5.0
_MAX_ITERATIONS = 25


class Classifier:
    """Logistic regression on hashed ``features`` that predicts a zero-based class ``label``.

    String features are categorical and numeric features are continuous. Null and unseen values
    contribute nothing to the prediction, so every row can be scored.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, features: Sequence[str]
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.features = list(features)
        self.path: str | None = None
        self.mean_label: float | None = None

    def fit(self, train_df: DataFrame) -> Classifier:
        """Fit the model and save it to the warehouse. No model is created if the input is empty.

        Identical rows are first aggregated into one weighted row, so the optimizer does not scan
        every flight on each iteration.
        """
        weighted_df, metrics = materialize_with_metrics(
            train_df.groupBy(*self.features, "label").agg(
                *named_columns(weight="count(*)")
            ),
            "training",
            flights="sum(weight)",
            mean_label="sum(label * weight) / sum(weight)",
        )
        if metrics["flights"]:
            hasher = FeatureHasher(
                inputCols=self.features,
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
            )
            regression = LogisticRegression(
                weightCol="weight",
                regParam=_PRIOR_WEIGHT / metrics["flights"],
                standardization=False,
                maxIter=_MAX_ITERATIONS,
                tol=1e-4,
            )
            model_dir = WorkFolder(
                self.warehouse.spark, self.warehouse.root / "models", self.name
            )
            self.path, self.mean_label = model_dir / "pipeline", metrics["mean_label"]
            model = Pipeline(stages=[hasher, regression]).fit(weighted_df)
            if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
                log.warning(
                    "%s has not converged in %d iterations", self.name, _MAX_ITERATIONS
                )
            model.save(self.path)
        return self

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``chances``, the saved model's class probabilities indexed by label.

        Returns an empty DataFrame if no model has been fitted.
        """
        if self.path is None:
            return df.where("false").selectExpr("*", "array(0D) AS chances")
        scored_df = PipelineModel.load(self.path).transform(df)
        return scored_df.select(
            *df.columns, vector_to_array("probability").alias("chances")
        )


def record_model_metric(
    warehouse: Warehouse,
    model: str,
    metric: str,
    value: float | None,
    baseline: float | None,
) -> None:
    """Log and store a model's holdout metric alongside that of a naive baseline."""
    log.info(
        "%s: %s is %s, against %s for the baseline", model, metric, value, baseline
    )
    row = {"model": model, "metric": metric, "value": value, "baseline": baseline}
    warehouse.table(MODEL_QUALITY).append(
        create_local_df(
            warehouse.spark,
            [row | {"processed_dttm": layout.now()}],
            MODEL_QUALITY.schema,
        )
    )
