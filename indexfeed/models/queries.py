"""Train and apply each model on a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexfeed.models import anomalies, exits, peers, ranges
from indexfeed.sources.dataset import Dataset


def predict_index_exits(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Train on earlier months and predict which holdings are about to be dropped from their index."""
    return exits.predict_exits(Dataset(spark, data_dir).positions(), train_before)


def forecast_weight_ranges(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 4, 1)
) -> DataFrame:
    """Forecast a 90% prediction interval for each holding's next weight, for validating new snapshots."""
    return ranges.forecast_ranges(Dataset(spark, data_dir).positions(), train_before)


def cluster_indexes_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster indexes into peer groups by the sector weights of their current portfolios."""
    dataset = Dataset(spark, data_dir)
    return peers.cluster_sector_peers(dataset.portfolios(), dataset.listings())


def anomalous_snapshot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each snapshot against its index's historical baseline and flag anomalies for review."""
    return anomalies.score_snapshots(Dataset(spark, data_dir).raw_holdings())
