"""Table readers and production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.llm import mixing
from indexfeed.llm.labelled import is_held_out
from indexfeed.sources.dataset import Dataset

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (1, 2, 3)
# Maximum upsampling rate for a document in a mixture.
MAX_RATE = 3
# Number of largest languages whose shares are preserved in a mixture.
NUM_PRESERVED_LANGUAGES = 8
NUM_SHARDS = 16


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, folder).path(table_name))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def compute_mix_targets(docs: DataFrame, size: Column) -> DataFrame:
    """Compute per-source token targets that preserve the total, cycling through :data:`SOURCE_WEIGHTS`."""
    return mixing.compute_token_targets(
        mixing.assign_cyclic_weights(
            mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
        ),
        MAX_RATE,
    )


def shard_dimensions() -> dict[str, Column]:
    """Return the clustering dimensions: the columns that shard readers filter on."""
    return {
        "source": F.col("source"),
        "lang": F.col("lang"),
        "length": F.col("n_chars"),
    }
