"""Sample labelled training documents and define the holdout fold for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout fold excluded from training. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string").cast("binary")) % NUM_FOLDS == 0,
        F.lit(False),
    )


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 0/1 ``label`` for at most ``max_documents`` labelled ids.

    Ids are taken in hash order, so the sample is deterministic. Rows with a null id or label are
    skipped, and an id with several labels takes the maximum. The limit also makes the broadcast safe.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max((F.col(label_col).cast("int") > 0).cast("int")).alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
