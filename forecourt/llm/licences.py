"""Licence detection by matching digests of canonicalized text. Uses only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, list numbers, copyright lines
and spelling variants are ignored. Any other change in wording prevents a match, since it may change the terms.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.licence_texts import get_known_licence_texts
from forecourt.operators.skew import skew_aware_join
from forecourt.workspace import materialize

# Maps each variant stem to its canonical spelling. Applied after whitespace has been removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Lines may start with comment markers. Wrapped prose such as "copyright holders be liable" must not match as a
# copyright line.
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]*?"
_COPYRIGHT_LINE_PATTERN = (
    rf"(?:copyright\W*?(?:\(c\)|©|\d{{4}}|[<\[]y)|©|\(c\)\h*\d{{4}}).*"
)
_RIGHTS_RESERVED_PATTERN = rf"(?:\n{_NON_ALPHANUMERIC_PATTERN}all rights reserved{_NON_ALPHANUMERIC_PATTERN}$)?"
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-h])[.)]\h"
_IGNORED_TEXT_PATTERN = rf"(?md)^{_NON_ALPHANUMERIC_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_NUMBER_PATTERN})"


def canonical_text(text: Column | str) -> Column:
    """Normalize text to the letters and digits used for licence matching. Returns null for null input."""
    return _normalize_spelling(F.replace(_canonical_lines(text), F.lit("\n")))


def build_licence_catalogue(licence_texts: DataFrame) -> DataFrame:
    """Build a ``(licence, digest)`` catalogue from ``licence_texts (licence, text)``, dropping nulls and empty texts."""
    canonical = licence_texts.select(
        "licence", canonical_text("text").alias("canonical")
    )
    digests = canonical.select(
        "licence", _digest(F.col("canonical")).alias("digest")
    ).distinct()
    return materialize(digests, "licence-digests").dropna()


def load_builtin_licence_texts(spark: SparkSession) -> DataFrame:
    """Load the built-in short licences, standard headers and one-line notices as ``(licence, text)``."""
    entries_json = json.dumps(
        [
            {"licence": licence, "text": text}
            for licence, text in get_known_licence_texts()
        ]
    )
    entries = F.from_json(
        F.lit(entries_json), "array<struct<licence: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def read_licence_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of ``<licence>.txt`` files, such as the SPDX licence list, as ``(licence, text)``."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.txt")
    return files.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    ).toDF("licence", "text")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match the full text and each complete line of ``docs (doc_id, text)`` against a licence catalogue.

    Text that is null, or empty after canonicalization, has a null digest and no licences. Rows are deduplicated by
    id (null-safe) and canonical text. Other columns are ignored.

    Args:
        catalogue: output of :func:`build_licence_catalogue`. Defaults to a catalogue built from
            :func:`load_builtin_licence_texts`.

    Returns:
        ``doc_id``; ``digest``, the SHA-256 of the canonical text; ``is_licence``, whether the full text matches a
        catalogue entry; and ``licences``, the sorted licences matched by the full text or any line.
    """
    if catalogue is None:
        catalogue = build_licence_catalogue(
            load_builtin_licence_texts(docs.sparkSession)
        )
    doc_lines = docs.select(
        "doc_id",
        F.split(F.coalesce(_canonical_lines("text"), F.lit("")), "\n").alias("lines"),
    )
    doc_digests = doc_lines.select(
        "doc_id",
        _digest(_normalize_spelling(F.array_join("lines", ""))).alias("text_digest"),
        F.array_distinct(
            F.transform("lines", lambda line: _digest(_normalize_spelling(line)))
        ).alias("line_digests"),
    )
    digests = F.array_prepend("line_digests", F.col("text_digest"))
    candidates = doc_digests.select(
        "doc_id", "text_digest", F.posexplode(digests).alias("line", "digest")
    )
    return (
        skew_aware_join(candidates, catalogue.select("digest", "licence"), "digest")
        .filter("line = 0 OR licence IS NOT NULL")
        .groupBy("doc_id", F.col("text_digest").alias("digest"))
        .agg(
            F.expr("bool_or(line = 0 AND licence IS NOT NULL) AS is_licence"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
        )
    )


def _canonical_lines(text: Column | str) -> Column:
    cleaned = F.replace(
        F.regexp_replace(F.lower(text), _IGNORED_TEXT_PATTERN, ""),
        F.lit("&"),
        F.lit("and"),
    )
    return F.regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", "")


def _normalize_spelling(text: Column) -> Column:
    def replace_variant(acc: Column, pair: Column) -> Column:
        return F.when(
            acc.contains(pair[0]), F.replace(acc, pair[0], pair[1])
        ).otherwise(acc)

    pairs = F.from_json(
        F.lit(json.dumps(list(EQUIVALENT_SPELLINGS.items()))), "array<array<string>>"
    )
    return F.aggregate(pairs, text, replace_variant)


def _digest(canonical: Column) -> Column:
    """Return the SHA-256 of a canonical text, or null if it is empty."""
    # Use an array instead of nullif, which would evaluate the text expression twice.
    return F.sha2(F.get(F.array_remove(F.array(canonical), ""), 0), 256)
