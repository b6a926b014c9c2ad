"""Predict an industry code from the words in a business's name and activity (naive Bayes)."""

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinproof.functions.text import industry_code
from pinproof.models.holdout import IS_HELD_OUT, IS_TRAINING, with_subset
from pinproof.operators.relational import join_lookup
from pinproof.storage.scratch import checkpoint

log = logging.getLogger(__name__)

# Hash buckets (weights per industry code). Hashing bounds the model size without dropping words.
WORD_BUCKETS = 1 << 14


def build_industry_examples(
    register: DataFrame, industry_codes: DataFrame
) -> DataFrame:
    """Return each record's ``words``, ``known_kbli`` (null for unlisted codes) and ``subset``.

    Digits are removed first to prevent label leakage from codes in the activity text.
    """
    text = r"lower(regexp_replace(concat_ws(' ', nama_usaha, kegiatan_usaha), r'\p{N}', ''))"
    words = rf"array_distinct(regexp_extract_all({text}, r'\p{{L}}+', 0)) AS words"
    records = register.select("record_no", F.expr(words), industry_code().alias("kbli"))
    labelled = join_lookup(
        records, industry_codes.selectExpr("kbli", "kbli AS known_kbli"), ["kbli"]
    )
    return with_subset(labelled.drop("kbli"), "known_kbli IS NOT NULL")


def train_industry_model(
    train_df: DataFrame, num_buckets: int = WORD_BUCKETS
) -> PipelineModel:
    """Fit a naive Bayes pipeline on all training examples, without pruning the vocabulary."""
    indexer = StringIndexer(
        inputCol="known_kbli", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(train_df)
    # Scale smoothing with the square root of the word count to avoid overfitting to proper names.
    word_count = train_df.agg(F.expr("sum(size(words))")).first()[0]
    stages = [
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=num_buckets, binary=True
        ),
        NaiveBayes(smoothing=math.sqrt(word_count + 1) / num_buckets),
        IndexToString(
            inputCol="prediction", outputCol="predicted_kbli", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


def predict_industry_codes(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_kbli`` and its predicted probability as ``confidence``."""
    confidence = F.least(F.array_max(vector_to_array(F.col("probability"))), F.lit(1.0))
    return model.transform(examples).withColumn("confidence", confidence)


def train_and_predict_industry(
    register: DataFrame, industry_codes: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train a model, save it to ``model_path`` (must not exist), then reload it and predict.

    Returns the predictions for all records and their accuracy on the holdout set.
    """
    examples = checkpoint(build_industry_examples(register, industry_codes))
    train_df = examples.filter(IS_TRAINING)
    if train_count := train_df.count():
        train_industry_model(train_df).save(model_path)
        predictions = predict_industry_codes(examples, PipelineModel.load(model_path))
    else:
        predictions = examples.selectExpr(
            "*", "string(NULL) AS predicted_kbli", "double(NULL) AS confidence"
        )
    predictions = checkpoint(
        predictions.select(
            "record_no", "subset", "known_kbli", "predicted_kbli", "confidence"
        )
    )
    accuracy = (
        predictions.filter(IS_HELD_OUT)
        .selectExpr("avg(int(predicted_kbli = known_kbli))")
        .first()[0]
    )
    log.info(
        "industry codes: accuracy %s on held-out records, from %d examples",
        accuracy,
        train_count,
    )
    return predictions, accuracy
