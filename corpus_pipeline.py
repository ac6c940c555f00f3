"""Corpus pipeline from raw documents to training shards: ``spark-submit corpus_pipeline.py <data_dir> <output_dir>``.

Each stage reads the output of the previous stage. All stages except the last preserve the ``documents`` schema.
The first stage drops rows with no text or no letters, and empty input produces empty output. See each stage's
operator for how it handles duplicate rows and null IDs.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.jobs import SHARD_COUNT, training_mix
from forecourt.llm.languages import filter_by_language, train_language_model
from forecourt.llm.mixing import mix_sources
from forecourt.llm.sharding import Sharder, add_shard_positions
from forecourt.llm.tables import read_corpus_table
from forecourt.llm.tasks import working_tables
from forecourt.session import build_session
from forecourt.workspace import resolve_output_folder, write_parquet

SLOT_MAPS_CONFIG_KEY = "spark.forecourt.slotMaps"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages."""
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight in the training mix."""
    return mix_sources(docs, training_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``virtual_slot``, ``shard`` and ``position`` (within the shard) columns.

    If ``spark.forecourt.slotMaps`` is set, the slot map is persisted in that directory and later runs update it
    incrementally.
    """
    sharder = Sharder(
        spark,
        resolve_output_folder(
            spark, spark.conf.get(SLOT_MAPS_CONFIG_KEY, None), "slot-maps"
        ),
    )
    sharder.rebalance(docs, SHARD_COUNT)
    return add_shard_positions(sharder.assign(docs), SHARD_COUNT)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet under the stage name."""
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        with working_tables(spark):
            docs = write_parquet(
                apply_stage(spark, docs, sf_dir), f"{output_root}/{stage_name}"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare the documents of a data folder for training."
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir).groupBy(
        "shard"
    ).count().orderBy("shard").show()
