"""Train and save MLlib models, and load them for scoring."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLReadable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from roadflow.schemas import WINDOW_KEY
from roadflow.sources import files
from roadflow.sources.workspace import cached

_SAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class Learner:
    """A sensor-hour model defined by an estimator and SQL expressions for its features and target.

    If ``classes`` is set, the target is one of those labels; otherwise it is numeric. Null or
    non-finite features, such as those caused by an extreme reading, are replaced with 0.
    """

    make_estimator: Callable[[], Estimator]
    model_type: type[MLReadable]
    features: Mapping[str, str]
    target: str
    classes: Sequence[str] = ()

    def train(self, samples: DataFrame, model_path: str) -> None:
        """Fit on ``samples`` and save the model to a new path. Nothing is saved for empty input.

        Samples are partitioned and sorted by key first to make training deterministic.
        """
        num_partitions = math.ceil(samples.count() / _SAMPLES_PER_TASK)
        if not num_partitions:
            return
        training_data = (
            samples.select(
                *WINDOW_KEY, self._label(), self._feature_array().alias("features")
            )
            .repartition(num_partitions, *WINDOW_KEY)
            .sortWithinPartitions(*WINDOW_KEY, "label")
            .select("label", array_to_vector(col("features")).alias("features"))
        )
        with cached(training_data):
            self.make_estimator().fit(training_data).save(model_path)

    def score(self, samples: DataFrame, model_path: str) -> DataFrame:
        """Add the saved model's ``prediction``, which is null if no model was saved."""
        if not files.exists(samples.sparkSession, model_path):
            return samples.withColumn("prediction", lit(None))
        with_features = samples.withColumn(
            "features", array_to_vector(self._feature_array())
        )
        scored = self.model_type.load(model_path).transform(with_features)
        prediction = col("prediction")
        if self.classes:
            prediction = lit(list(self.classes))[prediction.cast("int")]
        return scored.select(*samples.columns, prediction.alias("prediction"))

    def _feature_array(self) -> Column:
        return expr(f"array({', '.join(map(_finite_or_zero, self.features.values()))})")

    def _label(self) -> Column:
        if not self.classes:
            return expr(_finite_or_zero(self.target)).alias("label")
        class_index = array_position(lit(list(self.classes)), expr(self.target)) - 1
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(self.classes)}}
        return class_index.cast("double").alias("label", metadata=label_metadata)


def clip_sql(formula: str, limit: float) -> str:
    """Return SQL that clips ``formula`` to ``[-limit, limit]`` and replaces null with 0."""
    return f"least(greatest(coalesce({formula}, 0D), -{limit}D), {limit}D)"


def _finite_or_zero(formula: str) -> str:
    return f"if(abs({formula}) < double('Infinity'), double({formula}), 0D)"
