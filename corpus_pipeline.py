"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the data directory containing `labels`
and `benchmark`. Stages preserve all input columns regardless of name, and empty input yields empty
output. Null text is treated as empty; each operator documents how it handles null ids and
duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from mendwork.llm.classifier import drop_low_quality, fit_quality_model
from mendwork.llm.decontamination import drop_contaminated
from mendwork.llm.mixing import mix_sources
from mendwork.llm.queries import training_labels
from mendwork.llm.sharding import assign_shards
from mendwork.llm.simhash import drop_near_duplicates
from mendwork.sources.parquet import read_table
from mendwork.sources.scratch import IterationCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and drop low-quality documents."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Upsampled documents appear more than once."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a `shard` column with each document's shard assignment."""
    return assign_shards(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and retained until
    the next checkpoint is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.write(stage(spark, docs, sf_dir))
    return docs
