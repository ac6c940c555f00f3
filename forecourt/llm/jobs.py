"""Corpus jobs. Each applies one operator, with production settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_leaks
from forecourt.llm.jaccard import cluster_near_duplicates
from forecourt.llm.languages import identify_languages, train_language_model
from forecourt.llm.licences import scan_licences
from forecourt.llm.mixing import compute_copy_counts, cyclic_weights, plan_mix
from forecourt.llm.quality import evaluate_quality
from forecourt.llm.sharding import Sharder, add_shard_positions
from forecourt.llm.substrings import remove_duplicate_spans
from forecourt.llm.tables import read_corpus_table
from forecourt.llm.templates import extract_main_text
from forecourt.llm.words import split_words
from forecourt.workspace import resolve_output_folder

SHARD_COUNT = 8


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the licences that match its whole text or one of its lines."""
    scanned = scan_licences(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "licences", F.nullif(F.array_join("licences", " AND "), F.lit(""))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document that contains a copy, paraphrase or excerpt of a benchmark item, with the evidence."""
    return find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity of at least 85% between their four-word shingle sets."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span that occurs in an earlier document, and summarize each document's remaining text."""
    remaining_text = F.array_join(split_words("text"), " ")
    return remove_duplicate_spans(_read_documents(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and thresholds adapted to its language and source."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix, including repeats."""
    docs = _read_documents(spark, data_dir)
    return compute_copy_counts(docs, training_mix(docs)).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        F.expr("size * copies AS taken"),
        "copies",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with 25% of the documents held out."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of eight shards balanced by bytes, and to a ``slot`` (position) in that shard."""
    docs = _read_documents(spark, data_dir)
    sharder = Sharder(
        spark, f"{resolve_output_folder(spark, output_dir, 'shards')}/slot_maps"
    )
    sharder.rebalance(docs, SHARD_COUNT)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    assignments = sharder.assign(docs).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return add_shard_positions(assignments, SHARD_COUNT).selectExpr(
        *(
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "position AS slot",
        ),
        *("int(NULL) AS grown_shard", "virtual_slot"),
    )


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling 3, 1, 2 and sampling rates capped at 2."""
    return plan_mix(docs, cyclic_weights([3, 1, 2]), total_share=1.5, max_rate=2)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
