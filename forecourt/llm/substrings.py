"""Exact substring deduplication: remove passages found in an earlier document, using sharded Aho-Corasick automata.

A corpus has far too many repeated phrases for one automaton, and scanning every document against every shard would
be quadratic in corpus size. Documents are therefore routed to the shards that can match them:

1. Each window of words is fingerprinted by its *anchor*, the minimum hash of its n-grams of half the window length
   (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, and adjacent ones share them.
2. Each anchor found in two or more documents gets a routing key (``home``) derived from one of its occurrences.
   Consecutive windows with the same key are extracted as an *excerpt* and sent to that key's shard, which co-locates
   the copies of a passage.
3. Each shard verifies which passages are duplicated and which document contains them first.
4. Each shard compiles its passages into an automaton and scans its excerpts with it.

A routing key with too many excerpts is salted across several shards, whose results are aggregated to verify its
windows.
"""

import math
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    select_id_and_text,
    map_chunks,
    with_key_aggregates,
    working_tables,
)
from forecourt.llm.words import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    TokenizedBatch,
    rolling_reduce,
    find_run_starts,
    rolling_hashes,
)
from forecourt.operators.skew import get_shuffle_partitions, skew_aware_join
from forecourt.workspace import materialize

WORDS_PER_SHARD = 100_000
# Maximum windows per excerpt, so that a very long document is distributed over many shards.
_WINDOWS_PER_SECTION = 1_024
_PHRASES_SCHEMA = (
    "shard bigint, phrase binary, first_id bigint, last_id bigint, is_settled boolean"
)
_SPANS_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int, first_id bigint"


def find_duplicate_spans(
    docs: DataFrame, window: int = 13, shard_words: int = WORDS_PER_SHARD
) -> DataFrame:
    """Find every run of ``window`` words in ``docs (doc_id, text)`` that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Repeats within a document do not count, and rows with
    the same id are treated as one document. Rows with a null id or text are skipped. Other columns are ignored.

    Args:
        shard_words: approximate number of words per automaton. Affects performance only, never the result.

    Returns:
        One row per span of duplicate windows: ``doc_id``, ``text_hash`` (the ``xxhash64`` of the text), ``start``
        and ``end`` (zero-based word offsets, end exclusive) and ``first_id``, the first document containing them.
        Adjacent spans can overlap.
    """
    phrase_schema = ddl_to_arrow_schema(_PHRASES_SCHEMA)
    span_schema = ddl_to_arrow_schema(_SPANS_SCHEMA)

    def build_phrases(excerpts: pa.Table) -> pa.Table:
        return pa.table(_build_shard_phrases(excerpts, window), phrase_schema)

    def match_phrases(phrases: pa.Table, excerpts: pa.Table) -> pa.Table:
        return (
            pa.table(_find_phrase_matches(phrases, excerpts), span_schema)
            if len(phrases)
            else span_schema.empty_table()
        )

    with working_tables(docs.sparkSession) as scope:
        texts = select_id_and_text(docs).filter(
            "doc_id IS NOT NULL AND text IS NOT NULL"
        )
        excerpts = _assign_shards(_build_candidate_excerpts(texts, window), shard_words)
        shard_phrases = materialize(
            excerpts.groupBy("shard").applyInArrow(build_phrases, _PHRASES_SCHEMA),
            "phrases",
        )
        cross_shard_phrases = with_key_aggregates(
            shard_phrases.filter("NOT is_settled"),
            "phrase",
            first_id=F.min("first_id"),
            last_id=F.max("last_id"),
        )
        phrases = (
            shard_phrases.filter("is_settled")
            .unionByName(cross_shard_phrases)
            .filter("first_id < last_id")
        )
        spans = (
            phrases.groupBy("shard")
            .cogroup(excerpts.groupBy("shard"))
            .applyInArrow(match_phrases, _SPANS_SCHEMA)
        )
        return scope.keep(spans, "repeated-spans")


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, shard_words: int = WORDS_PER_SHARD
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans`. All spans are detected on the input, before any removal.

    Returns:
        For each row: ``doc_id``, ``text``, ``n_words`` (before removal) and ``n_removed``. Each remaining word
        keeps its trailing whitespace. A text without duplicate spans, including null, is returned unchanged.
    """
    join_keys = ["doc_id", "text_hash"]
    preceding_spans = (
        Window.partitionBy(*join_keys)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.when(
        F.expr("cut_until < start"), F.expr("struct(cut_until AS start, start AS end)")
    )
    span_gaps = (
        find_duplicate_spans(docs, window, shard_words)
        .withColumn(
            "cut_until", F.coalesce(F.max("end").over(preceding_spans), F.lit(0))
        )
        .groupBy(*join_keys)
        .agg(
            F.sort_array(F.collect_list(gap)).alias("gaps"),
            F.max("end").alias("last_cut"),
        )
    )
    words_with_whitespace = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
    )
    joined = (
        select_id_and_text(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .join(span_gaps, join_keys, "left")
    )
    joined = joined.withColumn("words", words_with_whitespace).withColumn(
        "kept", _words_outside_spans()
    )
    return joined.select(
        "doc_id",
        F.coalesce(F.array_join("kept", ""), "text").alias("text"),
        F.array_size("words").cast("bigint").alias("n_words"),
        F.coalesce(F.array_size("words") - F.array_size("kept"), F.lit(0))
        .cast("bigint")
        .alias("n_removed"),
    )


def _words_outside_spans() -> Column:
    gaps = F.array_append(
        "gaps", F.expr("struct(last_cut AS start, array_size(words) AS end)")
    )
    return F.flatten(
        F.transform(
            gaps, lambda gap: F.slice("words", gap.start + 1, gap.end - gap.start)
        )
    )


def _build_candidate_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Build excerpts ``(home, doc_id, text_hash, start, words, text)`` that cover each candidate window exactly once."""
    with working_tables(texts.sparkSession) as outer_scope:
        with working_tables(texts.sparkSession) as inner_scope:
            schema = "anchor bigint, doc_id bigint, start int, windows int"
            anchors = materialize(
                map_chunks(texts, partial(_compute_anchor_runs, window=window), schema),
                "anchors",
            )
            section_hash = F.xxhash64(
                "doc_id", F.expr(f"start DIV {_WINDOWS_PER_SECTION}")
            )
            keyed_anchors = with_key_aggregates(
                anchors,
                "anchor",
                home=F.min(section_hash),
                first_id=F.min("doc_id"),
                last_id=F.max("doc_id"),
            )
            runs = F.sort_array(
                F.collect_list(F.struct("start", "windows", "home"))
            ).alias("runs")
            shared_anchors = inner_scope.keep(
                keyed_anchors.filter("first_id < last_id").groupBy("doc_id").agg(runs),
                "shared-anchors",
            )
        candidate_docs = texts.join(shared_anchors, "doc_id").withColumn(
            "text_hash", F.xxhash64("text")
        )
        schema = "home bigint, doc_id bigint, text_hash bigint, start int, words int, text binary"
        return outer_scope.keep(
            map_chunks(
                candidate_docs, partial(_extract_excerpts, window=window), schema
            ),
            "excerpts",
        )


def _compute_anchor_runs(piece: pa.RecordBatch, window: int) -> Columns:
    """Return one row per run of consecutive windows with the same anchor."""
    words = TokenizedBatch(piece["text"])
    anchor_size = (window + 1) // 2
    rows, window_starts = words.windows(window)
    anchors = rolling_reduce(
        np.minimum,
        rolling_hashes(words.hashes(), anchor_size),
        window - anchor_size + 1,
    )[window_starts]
    positions = window_starts - words.firsts[rows]
    run_starts = find_run_starts(anchors, rows, positions // _WINDOWS_PER_SECTION)
    return {
        "anchor": anchors[run_starts].view(np.int64),
        "doc_id": piece["doc_id"].take(rows[run_starts]),
        "start": positions[run_starts],
        "windows": np.diff(run_starts, append=len(anchors)),
    }


def _extract_excerpts(piece: pa.RecordBatch, window: int) -> Columns:
    """Merge each document's adjacent runs with the same routing key, and extract their words joined by single spaces."""
    words = TokenizedBatch(piece["text"])
    rows = np.repeat(
        np.arange(len(piece)), pc.list_value_length(piece["runs"]).to_numpy()
    )
    starts, window_counts, routing_keys = (
        field.to_numpy() for field in piece["runs"].flatten().flatten()
    )
    skipped_windows = starts - (np.cumsum(window_counts) - window_counts)
    run_starts = find_run_starts(
        rows, routing_keys, skipped_windows, starts // _WINDOWS_PER_SECTION
    )
    rows, starts, routing_keys = (
        rows[run_starts],
        starts[run_starts],
        routing_keys[run_starts],
    )
    # Clamp to the text length: when several texts share an id, a run from one can extend past the end of another.
    lengths = np.minimum(
        np.add.reduceat(window_counts, run_starts) + window - 1,
        words.counts[rows] - starts,
    )
    rows, starts, routing_keys, lengths = (
        values[lengths >= window] for values in (rows, starts, routing_keys, lengths)
    )
    word_offsets = words.firsts[rows] + starts
    return {
        "home": routing_keys,
        "doc_id": piece["doc_id"].take(rows),
        "text_hash": piece["text_hash"].take(rows),
        "start": starts,
        "words": lengths,
        "text": [
            b" ".join(words.text(start, end).split())
            for start, end in zip(word_offsets, word_offsets + lengths)
        ],
    }


def _assign_shards(excerpts: DataFrame, shard_words: int) -> DataFrame:
    """Assign each excerpt a ``shard``, setting ``is_spread`` if its routing key is salted across several shards."""
    total_words = excerpts.agg(F.sum("words")).first()[0] or 0
    shard_count = max(
        math.ceil(total_words / shard_words),
        4 * get_shuffle_partitions(excerpts.sparkSession),
    )
    words_per_bucket = max(total_words / shard_count, 1)
    salt_counts = excerpts.groupBy("home").agg(
        F.ceil(F.sum("words") / words_per_bucket).alias("lanes")
    )
    with_salt_counts = skew_aware_join(
        excerpts, materialize(salt_counts.filter("lanes > 1"), "crowded-homes"), "home"
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.coalesce("lanes", F.lit(1)))
    return with_salt_counts.select(
        F.pmod(F.xxhash64("home", salt), F.lit(shard_count)).alias("shard"),
        F.col("lanes").isNotNull().alias("is_spread"),
        "doc_id",
        "text_hash",
        "start",
        "text",
    )


def _build_shard_phrases(excerpts: pa.Table, window: int) -> Columns:
    """Build one shard's phrases, each with the first and last document that contains it in that shard.

    Windows that always occur consecutively are merged into one phrase, so a passage is stored in the automaton only
    once. A window that may also occur in other shards is emitted as its own phrase, with ``is_settled`` false.
    """
    excerpts = excerpts.sort_by("doc_id")
    words = TokenizedBatch(excerpts["text"])
    rows, window_starts = words.windows(window)
    doc_ids = excerpts["doc_id"].to_numpy()[rows]
    hashes = rolling_hashes(words.hashes(), window)[window_starts]
    _, first_indices, ngram_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    last_ids = doc_ids[first_indices]
    is_shard_local = np.ones(len(first_indices), bool)
    np.maximum.at(last_ids, ngram_ids, doc_ids)
    is_shard_local[ngram_ids[excerpts["is_spread"].to_numpy()[rows]]] = False

    def has_unique_neighbour(step: int) -> np.ndarray:
        """For each distinct window, check that it is shard-local and always has the same window at offset ``step``."""
        neighbours = np.where(
            np.roll(window_starts, -step) == window_starts + step,
            np.roll(ngram_ids, -step),
            -1,
        )
        neighbours[np.roll(rows, -step) != rows] = -1
        is_unique = is_shard_local.copy()
        is_unique[
            ngram_ids[
                (neighbours < 0) | (neighbours != neighbours[first_indices][ngram_ids])
            ]
        ] = False
        return is_unique

    merges_with_next = has_unique_neighbour(1)[ngram_ids] & np.roll(
        has_unique_neighbour(-1)[ngram_ids], -1
    )
    candidates = np.sort(
        first_indices[(last_ids > doc_ids[first_indices]) | ~is_shard_local]
    )
    first_windows = candidates[~merges_with_next[candidates - 1]]
    last_windows = candidates[~merges_with_next[candidates]]
    return {
        "shard": excerpts["shard"].take(rows[first_windows]),
        "phrase": [
            words.text(start, end)
            for start, end in zip(
                window_starts[first_windows], window_starts[last_windows] + window
            )
        ],
        "first_id": doc_ids[first_windows],
        "last_id": last_ids[ngram_ids[first_windows]],
        "is_settled": is_shard_local[ngram_ids[first_windows]],
    }


def _find_phrase_matches(phrases: pa.Table, excerpts: pa.Table) -> Columns:
    """Scan a shard's excerpts for its phrases with Aho-Corasick, keeping matches in documents after ``first_id``."""
    texts = phrases["phrase"].to_pylist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    # Latin-1 maps each byte to one character. Padding each phrase with spaces prevents partial-word matches.
    for phrase_id, text in enumerate(texts):
        automaton.add_word(f" {text.decode('latin-1')} ", phrase_id)
    automaton.make_automaton()
    words = TokenizedBatch(excerpts["text"])
    matches = np.fromiter(
        chain.from_iterable(automaton.iter(words.data.decode("latin-1"))), np.int64
    )

    ends, phrase_ids = np.searchsorted(words.ends, matches[0::2]) + 1, matches[1::2]
    starts = ends - np.array([text.count(b" ") + 1 for text in texts])[phrase_ids]
    rows, first_ids = (
        np.searchsorted(words.firsts, starts, "right") - 1,
        phrases["first_id"].to_numpy()[phrase_ids],
    )
    is_duplicate = first_ids < excerpts["doc_id"].to_numpy()[rows]
    starts, ends, rows, first_ids = (
        values[is_duplicate] for values in (starts, ends, rows, first_ids)
    )

    run_starts = find_run_starts(rows, first_ids, np.cumsum(starts > np.roll(ends, 1)))
    rows = rows[run_starts]
    offsets = excerpts["start"].to_numpy()[rows] - words.firsts[rows]
    return {
        "doc_id": excerpts["doc_id"].take(rows),
        "text_hash": excerpts["text_hash"].take(rows),
        "start": starts[run_starts] + offsets,
        "end": np.maximum.reduceat(ends, run_starts) + offsets,
        "first_id": first_ids[run_starts],
    }
