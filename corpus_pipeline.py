"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. ``sf_dir`` is a dataset directory containing ``documents``,
``labels`` and ``benchmark``. Empty input produces empty output. Extra columns are passed through unless they
collide with the three columns added by the last stage. Long texts are never truncated, so a task needs
roughly 30 times the size of a text in memory.
"""

from pyspark.sql import DataFrame, SparkSession

from indexfeed.llm import mixing, recipe
from indexfeed.llm.decontamination import drop_contaminated
from indexfeed.llm.frames import settle
from indexfeed.llm.jaccard_join import drop_near_duplicates
from indexfeed.llm.quality_model import fit_quality
from indexfeed.llm.sharding import assign_shards, sort_by_curve_index
from indexfeed.storage import release, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. If there are no labels, all documents are kept.

    The threshold is inclusive. Null text is scored as empty, duplicates score the same, and text is not truncated.
    """
    return fit_quality(docs, recipe.read_training_labels(spark, sf_dir)).keep(
        docs, recipe.QUALITY_THRESHOLD
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ``doc_id`` (nulls last).

    Texts with no words are not clustered. Duplicate rows collapse to one, and long texts use all their shingles.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.75)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts never match.

    Duplicate rows are kept or dropped together, and long texts are scanned in full.
    """
    return drop_contaminated(
        docs, recipe.read_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share of the word count.

    Upsampled rows keep their ``doc_id``. Texts with no words contribute nothing and are dropped. Duplicate rows
    get the same number of copies, and long texts are never split.
    """
    word_count = mixing.word_count()
    return mixing.resample(
        docs, word_count, recipe.compute_mix_targets(docs, word_count), recipe.MAX_RATE
    )


def shard_along_curve(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot`` columns and sort by them. Each copy of a row gets its own slot.

    Nulls sort first in each dimension, ``doc_id`` and text break ties, and rows are not weighted by text length.
    """
    return sort_by_curve_index(
        assign_shards(docs, recipe.shard_dimensions(), recipe.NUM_SHARDS)
    )


PIPELINE_STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard_along_curve),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training shards from the documents, materializing each stage's output as Parquet for the next stage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        with scratch_scope() as scope:
            stage_output = scope.keep(settle(stage(spark, docs, sf_dir)))
        release(docs)
        docs = stage_output
    return docs
