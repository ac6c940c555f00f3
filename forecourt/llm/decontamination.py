"""Detect copied or paraphrased benchmark items in training documents.

Every document passage is compared with the benchmark passages by cosine similarity in a latent space. Each candidate
pair is then verified by checking the surrounding document text for the item's words, in order, and for its answer.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.latent import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    tokenize_for_search,
    hashes_to_term_ids,
    normalize_rows,
)
from forecourt.llm.tasks import (
    Columns,
    select_id_and_text,
    map_chunks,
    exclude_documents,
    working_tables,
)
from forecourt.operators.frames import union_all
from forecourt.workspace import materialize

# The benchmark is processed in blocks of roughly this size. A block's passage vectors take four times as much memory.
BLOCK_BYTES = 4 << 20
# With a stride of 1.5 * BLOCK_WORDS, every other item passage aligns closely with a document passage.
_ITEM_STRIDE = BLOCK_WORDS + BLOCK_WORDS // 2
_COSINES_PER_CHUNK = 1 << 18
_PAIRS_PER_CHUNK = 1 << 14
_LEAK_FIELDS = ("item_id", "kind", "overlap", "has_answer", "cosine", "near_word")
_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, kind string, overlap double, has_answer boolean, cosine double, near_word int"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. *Overlap* is the fraction of an item's words found in order in a document span.

    Attributes:
        min_cosine: Minimum cosine similarity for two passages to become a candidate pair.
        min_common_words: Minimum number of words a candidate pair must share, in order, for its span to be checked.
        copy_overlap: Minimum overlap to classify a span as a ``copy``.
        paraphrase_overlap: Minimum overlap to classify a span that also contains the answer as a ``paraphrase``.
        excerpt_words: Minimum number of consecutive item words to classify any other span as an ``excerpt``.
        closing_words: Number of trailing words used as the answer for an item without one (a completion task).
        min_item_words: Minimum item length in words. Shorter items could occur in any text and are skipped.
    """

    min_cosine: float = 0.5
    min_common_words: int = 6
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    excerpt_words: int = 13
    closing_words: int = 4
    min_item_words: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    latent_space: LatentSpace | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search the full text of ``docs (doc_id, text)`` for items from ``benchmark (item_id, text[, answer])``.

    Matching ignores case, punctuation and whitespace. Rows in either table with no ID or no text never match.
    Duplicate rows count once, and extra columns are ignored. Candidate retrieval is approximate, but every
    reported leak is verified word by word.

    Args:
        latent_space: Latent space used for retrieval. By default, one is fitted on all documents and items.

    Returns:
        One row per leaked (``doc_id``, ``item_id``) pair, with the ``kind``, ``overlap``, ``has_answer``, ``cosine``
        and ``near_word`` (a word position within the span) of the span with the highest overlap.
    """
    spark = docs.sparkSession
    texts_df = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text", F.make_valid_utf8("text"))
    )
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items_df = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("bigint"),
        F.make_valid_utf8("text").alias("text"),
        F.make_valid_utf8(answer.cast("string")).alias("answer"),
    )
    with working_tables(spark) as temp_tables:
        items_df = materialize(items_df.distinct(), "items")
        latent_space = latent_space or fit_latent_space(texts_df, items_df)
        term_vectors = spark.sparkContext.broadcast(latent_space.term_vectors)
        total_bytes = items_df.agg(
            F.sum(F.octet_length(F.concat_ws("", "text", "answer")))
        ).first()[0]
        num_blocks = math.ceil((total_bytes or 1) / block_bytes)
        leak_dfs = []
        for block_id in range(num_blocks):
            block = items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            ).toArrow()
            index = spark.sparkContext.broadcast(
                _build_item_index(block, latent_space.term_vectors, rules)
            )
            search_chunk = partial(
                _find_leaks_in_chunk,
                term_vectors=term_vectors,
                index=index,
                rules=rules,
            )
            leak_dfs.append(
                materialize(map_chunks(texts_df, search_chunk, _LEAKS_SCHEMA), "leaks")
            )
            index.destroy()
        term_vectors.destroy()
        best_match = F.max(
            F.struct("overlap", "has_answer", "cosine", "near_word", "kind")
        ).alias("leak")
        leaks_df = (
            union_all(leak_dfs)
            .groupBy("doc_id", "item_id")
            .agg(best_match)
            .select("*", "leak.*")
        )
        return temp_tables.keep(leaks_df.select("doc_id", *_LEAK_FIELDS), "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns of ``docs``."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rules))


def common_subsequence_length(item: Sequence, span: Sequence) -> int:
    """Compute the longest common subsequence (LCS) length.

    Uses the bit-parallel algorithm of Crochemore et al. (2001), with one bit per word of ``item``.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(item):
        match_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for word in filter(match_masks.__contains__, span):
        matched = unmatched & match_masks[word]
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(item) - unmatched.bit_count()


def classify_leak(
    item: Sequence, answer: Sequence, span: Sequence, rules: LeakRules
) -> tuple[str, float, bool] | None:
    """Return ``(kind, overlap, has_answer)`` for ``span``, or None if it is not a leak."""
    lcs_length = common_subsequence_length(item, span)
    overlap = lcs_length / len(item)
    if (
        overlap < min(rules.copy_overlap, rules.paraphrase_overlap)
        and lcs_length < rules.excerpt_words
    ):
        return None
    has_answer = _has_common_ngram(answer, span, len(answer))
    if overlap >= rules.copy_overlap:
        return "copy", overlap, has_answer
    if overlap >= rules.paraphrase_overlap and has_answer:
        return "paraphrase", overlap, has_answer
    return (
        ("excerpt", overlap, has_answer)
        if _has_common_ngram(item, span, rules.excerpt_words)
        else None
    )


def _has_common_ngram(left: Sequence, right: Sequence, n: int) -> bool:
    def iter_ngrams(words: Sequence) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(n)))

    return not set(iter_ngrams(left)).isdisjoint(iter_ngrams(right))


def _build_item_index(
    block: pa.Table, term_vectors: np.ndarray, rules: LeakRules
) -> tuple:
    """Build the search index for a block of benchmark items.

    Returns the unit vector, term IDs and (item index, start offset) of each passage, followed by the ID, word hashes
    and answer hashes of each item.
    """

    def hash_words(texts: pa.ChunkedArray) -> list[np.ndarray]:
        words = tokenize_for_search(texts)
        return np.split(words.hashes(), words.firsts[1:])

    terms, locations, items = [], [], []
    for item_id, words, answer in zip(
        block["item_id"].to_pylist(),
        hash_words(block["text"]),
        hash_words(block["answer"]),
    ):
        if len(words) < max(rules.min_item_words, 1):
            continue
        padded_terms = np.pad(
            hashes_to_term_ids(words, len(term_vectors)), (0, PASSAGE_WORDS)
        )
        last_start = max(len(words) - PASSAGE_WORDS, 0)
        for start in [*range(0, last_start, _ITEM_STRIDE), last_start]:
            terms.append(padded_terms[start : start + PASSAGE_WORDS])
            locations.append((len(items), start))
        items.append(
            (item_id, words, answer if len(answer) else words[-rules.closing_words :])
        )
    terms = np.array(terms, np.int32).reshape(-1, PASSAGE_WORDS)
    return (
        normalize_rows(sum(term_vectors[column] for column in terms.T)),
        terms,
        locations,
        items,
    )


def _find_candidate_pairs(
    vectors: np.ndarray, queries: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of (vector indices, query indices, cosines) for pairs at or above ``min_cosine``."""
    chunk_size, buffer, num_buffered = (
        _COSINES_PER_CHUNK // max(len(queries), 1) + 16,
        [],
        0,
    )
    for offset in range(0, len(vectors), chunk_size):
        cosines = (vectors[offset : offset + chunk_size] @ queries.T).ravel()
        flat_indices = np.flatnonzero(cosines >= min_cosine)
        buffer.append(
            (
                offset + flat_indices // len(queries),
                flat_indices % len(queries),
                cosines[flat_indices],
            )
        )
        num_buffered += len(flat_indices)
        if num_buffered >= _PAIRS_PER_CHUNK or offset + chunk_size >= len(vectors):
            pairs = [np.concatenate(values) for values in zip(*buffer)]
            for start in range(0, num_buffered, _PAIRS_PER_CHUNK):
                yield tuple(
                    values[start : start + _PAIRS_PER_CHUNK] for values in pairs
                )
            buffer, num_buffered = [], 0


def _batch_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorized :func:`common_subsequence_length` over a batch of passage pairs."""
    match_masks = np.zeros(left.T.shape, np.uint16)
    left = np.ascontiguousarray(left.T)
    for position, terms in enumerate(np.ascontiguousarray(right.T)):
        match_masks |= (left == terms) * np.uint16(1 << position)
    unmatched = ~np.zeros(len(right), np.uint16)
    for mask in match_masks:
        matched = unmatched & mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched)


def _find_leaks_in_chunk(
    piece: pa.RecordBatch, term_vectors: Broadcast, index: Broadcast, rules: LeakRules
) -> Columns:
    query_vectors, query_terms, locations, items = index.value
    passages = Passages(piece["text"], len(term_vectors.value))

    def iter_candidates() -> Iterator[tuple[int, int, float]]:
        vectors = normalize_rows(passages.sum_terms(term_vectors.value))
        for passage_ids, query_ids, cosines in _find_candidate_pairs(
            vectors, query_vectors, rules.min_cosine
        ):
            mask = (
                _batch_lcs_lengths(
                    passages.terms_in(passage_ids), query_terms[query_ids]
                )
                >= rules.min_common_words
            )
            yield from zip(
                passage_ids[mask].tolist(),
                query_ids[mask].tolist(),
                cosines[mask].tolist(),
            )

    row_indices, leaks = [], []
    for passage_id, query_id, cosine in iter_candidates():
        row_idx = passages.rows[passage_id]
        near_word = int(passages.starts[passage_id])
        item_idx, offset = locations[query_id]
        item_id, item_words, answer = items[item_idx]
        doc_words = passages.hashes[passages.words.firsts[row_idx] :][
            : passages.words.counts[row_idx]
        ]
        start = near_word - offset
        margin = BLOCK_WORDS + len(item_words) // 4
        span = doc_words[
            max(start - margin, 0) : start + len(item_words) + len(answer) + margin
        ]
        if classification := classify_leak(
            item_words.tolist(), answer.tolist(), span.tolist(), rules
        ):
            row_indices.append(row_idx)
            leaks.append((item_id, *classification, round(cosine, 3), near_word))
    columns = {
        name: [leak[position] for leak in leaks]
        for position, name in enumerate(_LEAK_FIELDS)
    }
    return {
        "doc_id": piece["doc_id"].take(pa.array(row_indices, pa.int64())),
        **columns,
    }
