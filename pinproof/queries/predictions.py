"""Queries that train models on the input dataset and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from pinproof.models.found import train_and_predict_found
from pinproof.models.geocoder import geocode
from pinproof.models.industry import train_and_predict_industry
from pinproof.models.officers import compute_outlier_scores
from pinproof.queries.dataset import Dataset
from pinproof.storage import scratch


def predict_industry_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an industry code for every record."""
    data = Dataset(spark, data_dir)
    model_path = f"{scratch.create_scratch_folder(spark)}/model"
    predictions, _ = train_and_predict_industry(
        data.register(), data.table("industry_codes"), model_path
    )
    return predictions


def predict_business_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each business is found during a field visit."""
    model_path = f"{scratch.create_scratch_folder(spark)}/model"
    probabilities, _ = train_and_predict_found(
        Dataset(spark, data_dir).register(), model_path
    )
    return probabilities


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each record's coordinates from its address."""
    data = Dataset(spark, data_dir)
    estimates, _ = geocode(data.register(), data.boundaries())
    return estimates


def officer_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores from each officer's check rate, spatial spread and results."""
    data = Dataset(spark, data_dir)
    return compute_outlier_scores(data.checks(), data.boundaries())
