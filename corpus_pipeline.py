"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage preserves extra columns regardless of their names, treats null text as empty,
processes text of any length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from fridaycast.llm.decontamination import drop_contaminated
from fridaycast.llm.mixing import Mixture, round_robin_weights
from fridaycast.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_table, training_labels
from fridaycast.llm.sharding import write_shards
from fridaycast.llm.simhash import drop_near_duplicates
from fridaycast.llm.tables import saved
from fridaycast.llm.toxicity import drop_toxic, fit_toxicity
from fridaycast.session import new_temp_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labels in ``sf_dir``. Duplicates get the same result."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash group, keeping the smallest id. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Texts with no words are kept; duplicates get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, preserving its id, so every source (including null) meets its weight.

    Duplicate rows each count towards their source's size and are sampled the same number of times.
    """
    return Mixture(docs, round_robin_weights(SOURCE_WEIGHTS)).documents()


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as shuffled shards. Adds or replaces ``shard`` and ``slot``."""
    return write_shards(docs, output or new_temp_path(spark, "shards"), N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's output from shared storage.

    The final stage writes Parquet partitioned by shard (``shard=N``) to the new directory ``output``, or under
    ``spark.checkpoint.dir`` if no output is given.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for name, stage in transform_stages:
        docs = saved(stage(spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir, output)
