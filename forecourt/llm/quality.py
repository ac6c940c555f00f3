"""Quality filtering with adaptive thresholds per language and source. Uses only built-in Spark functions.

Each metric's distribution is stored as a DDSketch (Masson, Rim and Lee, 2019), a histogram with geometrically growing
buckets. Sketches merge by summing counts, so merging across batches, or across a language's sources, gives exactly
the sketch of the combined data. A document fails a rule if it is an outlier relative to its group's quartiles.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.tasks import exclude_documents
from forecourt.llm.words import WHITESPACE_CHARS, WORD_PATTERN, split_words
from forecourt.operators.frames import union_all
from forecourt.operators.skew import skew_aware_join
from forecourt.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Quantiles have a relative error of at most 1%. Values below _MIN_SKETCH_VALUE are clamped to it.
_BUCKET_RATIO = 1.02
_MIN_SKETCH_VALUE = 1e-4
_GROUP_KEYS = ["lang", "source"]


class QualityRule(NamedTuple):
    """An outlier check on a metric, defined as a SQL expression over the output of :func:`compute_text_counts`.

    High outliers always fail; low outliers fail only if ``or_low`` is set. ``least_spread`` is a lower bound on the
    interquartile range (IQR), needed for metrics that are 0 in most documents.
    """

    name: str
    measure: str
    least_spread: float
    or_low: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.35, or_low=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.03),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.12),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.05),
)


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Compute counts over the full text of each row of ``docs (doc_id, text, lang, source)``.

    Null text is treated as empty.

    Returns:
        ``doc_id``, ``lang``, ``source``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
        ``n_dup_lines`` (lines that contain a word and duplicate an earlier line), ``n_repeat_words`` (words covered by
        a repeated trigram), ``n_lines`` (lines that contain a word), ``n_capitals`` and ``n_non_letters`` (within
        words).
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    tokenized = (
        docs.select("doc_id", *_GROUP_KEYS, F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", split_words("text"))
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("triples", _sorted_trigrams(F.col("words")))
        .withColumn("repeats", _repeated_trigram_positions(F.col("triples")))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "n_lines": F.size("lines"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CHARS}]"),
    }
    return tokenized.select(
        "doc_id",
        *_GROUP_KEYS,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def build_quality_sketches(
    counts: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a sketch of each rule's metric over documents with words: ``(lang, source, rule, bucket, documents)``."""
    bucket = F.round(
        F.ln(F.greatest("value", F.lit(_MIN_SKETCH_VALUE))) / math.log(_BUCKET_RATIO)
    ).cast("int")
    metrics = counts.select(
        *_GROUP_KEYS,
        *(F.expr(rule.measure).cast("double").alias(rule.name) for rule in rules),
    )
    values = metrics.unpivot(_GROUP_KEYS, None, "rule", "value").filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*_GROUP_KEYS, "rule", bucket.alias("bucket")).agg(
        F.count("*").alias("documents")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches from multiple batches. The result is identical to sketching all their documents at once."""
    return (
        union_all(sketches)
        .groupBy(*_GROUP_KEYS, "rule", "bucket")
        .agg(F.sum("documents").alias("documents"))
    )


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    reach: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute Tukey's fences per language and source: ``Q1 - reach * IQR`` and ``Q3 + reach * IQR``.

    A group with fewer than ``min_documents`` falls back to the merged sketches of its language, then to the whole
    corpus if the language also has too few. A null language or source forms its own group.

    Returns:
        ``lang``, ``source``, ``basis`` (``source``, ``language`` or ``corpus``) and ``limits``, a map from rule name
        to its ``low`` and ``high`` thresholds. ``low`` is null for rules without a lower bound.
    """
    groups = sketches.select(*_GROUP_KEYS).distinct()
    for basis, keys in (("source", _GROUP_KEYS), ("language", ["lang"])):
        limits = _compute_tukey_fences(sketches, keys, rules, reach).filter(
            F.col("documents") >= min_documents
        )
        groups = skew_aware_join(
            groups,
            limits.select(*keys, F.col("limits").alias(f"by_{basis}")),
            keys,
            match_nulls=True,
        )
    corpus_limits = (
        _compute_tukey_fences(sketches, [], rules, reach).select("limits").scalar()
    )
    basis = "nvl2(by_source, 'source', nvl2(by_language, 'language', 'corpus'))"
    return groups.select(
        *_GROUP_KEYS,
        F.expr(basis).alias("basis"),
        F.coalesce("by_source", "by_language", corpus_limits).alias("limits"),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the quality rules on each row of ``docs (doc_id, text, lang, source)``.

    Duplicate rows are evaluated separately. Other columns are ignored.

    Args:
        thresholds: output of :func:`compute_adaptive_thresholds`, computed from ``docs`` by default. A metric equal to
            its threshold passes. Documents whose group has no thresholds are checked against the base rules only.

    Returns:
        The columns of :func:`compute_text_counts`; ``base_failed`` (fewer than 50 words, or more than half of them
        repeated, regardless of the group's thresholds); ``failed_rules``; the threshold ``basis``; and ``kept``.
    """
    counts = materialize(compute_text_counts(docs), "text-counts")
    if thresholds is None:
        thresholds = materialize(
            compute_adaptive_thresholds(
                materialize(build_quality_sketches(counts, rules), "sketches"), rules
            ),
            "thresholds",
        )

    def rule_name_if_failed(rule: QualityRule) -> Column:
        value = F.expr(rule.measure)
        limits = F.try_element_at("limits", F.lit(rule.name))
        return F.when((value < limits.low) | (value > limits.high), rule.name)

    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return (
        skew_aware_join(counts, thresholds, _GROUP_KEYS, match_nulls=True)
        .withColumn("base_failed", base_failed)
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(rule_name_if_failed, rules)))
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("limits")
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    thresholds: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns.

    If a row fails, all rows with the same id are dropped. Null ids are treated as equal.
    """
    return exclude_documents(
        docs, evaluate_quality(docs, rules, thresholds).filter("NOT kept")
    )


def _sorted_trigrams(words: Column) -> Column:
    def build_trigram(word: Column, position: Column) -> Column:
        text = F.concat_ws(" ", word, words[position + 1], words[position + 2])
        return F.struct(text.alias("text"), position.alias("position"))

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_trigram
        )
    )


def _repeated_trigram_positions(trigrams: Column) -> Column:
    def has_adjacent_duplicate(trigram: Column, index: Column) -> Column:
        return (trigram.text == F.get(trigrams, index - 1).text) | (
            trigram.text == F.get(trigrams, index + 1).text
        )

    return F.sort_array(F.filter(trigrams, has_adjacent_duplicate).position)


def _count_covered_words(positions: Column) -> Column:
    newly_covered = F.transform(
        positions,
        lambda start, index: F.least(start - F.get(positions, index - 1), F.lit(3)),
    )
    return F.aggregate(newly_covered, F.lit(0), lambda acc, count: acc + count)


def _compute_tukey_fences(
    sketches: DataFrame, keys: Sequence[str], rules: Sequence[QualityRule], reach: float
) -> DataFrame:
    """Merge the sketches by ``keys`` and compute Tukey's fences. Each sketch has at most about 1,000 buckets."""
    merged = sketches.groupBy(*keys, "rule", "bucket").agg(
        F.sum("documents").alias("documents")
    )
    window = Window.partitionBy(*keys, "rule")
    cumulative_fraction = F.sum("documents").over(window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(window)

    def quantile(probability: float) -> Column:
        return F.pow(
            F.lit(_BUCKET_RATIO),
            F.min(F.when(F.col("share") >= probability, F.col("bucket"))),
        )

    def get_rule_field(field: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("rule") == rule.name, getattr(rule, field))
                for rule in rules
            )
        )

    quartiles = (
        merged.withColumn("share", cumulative_fraction)
        .groupBy(*keys, "rule")
        .agg(
            quantile(0.25).alias("lower"),
            quantile(0.75).alias("upper"),
            F.sum("documents").alias("documents"),
        )
    )
    margin = reach * F.greatest(
        F.col("upper") - F.col("lower"), get_rule_field("least_spread")
    )
    low = F.when(get_rule_field("or_low"), F.col("lower") - margin)
    high = F.col("upper") + margin
    entry = F.struct("rule", F.struct(low.alias("low"), high.alias("high")))
    return quartiles.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("limits"),
        F.max("documents").alias("documents"),
    )
