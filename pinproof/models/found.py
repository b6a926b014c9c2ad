"""Predict from register data the probability that a visit finds a business (logistic regression)."""

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.models.holdout import IS_HELD_OUT, IS_TRAINING, with_subset
from pinproof.storage.scratch import checkpoint, store
from pinproof.vocabulary import IS_FOUND, IS_UNCHECKED

log = logging.getLogger(__name__)

_CATEGORICAL_COLUMNS = (
    "status_perusahaan",
    "sumber_data",
    "skala_usaha",
    "rank_nama",
    "rank_alamat",
    "latlong_status",
    "kdkab",
)
_FEATURE_COLUMNS = (*_CATEGORICAL_COLUMNS, "score", "has_score")
# Feature hashing bounds the model size regardless of the categorical columns' cardinality.
_NUM_FEATURES = 4096


class EvaluationMetrics(NamedTuple):
    """Metrics comparing predicted probabilities with actual outcomes on the holdout set."""

    area_under_roc: float
    mean_chance: float
    share_found: float


def build_visit_examples(register: DataFrame) -> DataFrame:
    """Return each record's features, ``was_found`` label (null if unchecked) and ``subset``."""
    score = "try_cast(replace(skor_kalo, ',', '.') AS DOUBLE)"
    examples = register.selectExpr(
        "record_no",
        f"IF({IS_UNCHECKED}, NULL, {IS_FOUND}) AS was_found",
        *(f"coalesce({name}, '') AS {name}" for name in _CATEGORICAL_COLUMNS),
        f"coalesce({score} BETWEEN 0 AND 1, false) AS has_score",
        f"IF(has_score, {score} - 0.5D, 0D) AS score",
    )
    return with_subset(examples, "was_found IS NOT NULL")


def train_found_model(train_df: DataFrame) -> PipelineModel | None:
    """Fit a model, aggregating duplicates into weighted rows. Return None for empty input."""
    weighted = store(
        train_df.groupBy(
            *_FEATURE_COLUMNS, F.expr("double(was_found) AS label")
        ).count()
    )
    if not weighted.rows:
        return None
    stages = [
        FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_NUM_FEATURES
        ),
        LogisticRegression(
            weightCol="count", family="binomial", regParam=0.005, maxIter=25, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(weighted.table)


def predict_probabilities(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``chance``, the predicted probability of finding each business."""
    return model.transform(examples).withColumn(
        "chance", vector_to_array(F.col("probability"))[1]
    )


def train_and_predict_found(
    register: DataFrame, model_path: str
) -> tuple[DataFrame, EvaluationMetrics | None]:
    """Train a model, save it to ``model_path`` (must not exist), then reload it and predict."""
    examples = build_visit_examples(register)
    if model := train_found_model(examples.filter(IS_TRAINING)):
        model.save(model_path)
        predictions = predict_probabilities(examples, PipelineModel.load(model_path))
    else:
        predictions = examples.selectExpr("*", "double(NULL) AS chance")
    predictions = checkpoint(
        predictions.select("record_no", "subset", "was_found", "chance")
    )
    metrics = _evaluate_predictions(
        predictions.filter(IS_HELD_OUT).selectExpr(
            "chance", "double(was_found) AS label"
        )
    )
    log.info("chance of finding a business, on held-out records: %s", metrics)
    return predictions, metrics


def _evaluate_predictions(holdout_df: DataFrame) -> EvaluationMetrics | None:
    mean_probability, found_rate = holdout_df.selectExpr(
        "avg(chance)", "avg(label)"
    ).first()
    if mean_probability is None:
        return None
    auc = BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(holdout_df)
    return EvaluationMetrics(auc, mean_probability, found_rate)
