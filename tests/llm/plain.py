"""Pure-Python reference implementations of the corpus operators, used to compute expected results."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(values: Sequence, length: int) -> list[tuple]:
    return [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words((text or "").encode().lower().decode())
    return set(ngrams(tokens, min(width, len(tokens)))) if tokens else set()


def find_similarity_components(
    texts: Mapping[int, str | None], width: int, threshold: str
) -> list[tuple[int, int, int]]:
    """Return ``(doc_id, n_shingles, component_id)``, using the exact Jaccard similarity of every overlapping pair."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    min_jaccard = Fraction(threshold)
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            union_size = len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            if (
                overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
                and other_id not in components[doc_id]
            ):
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(doc_shingles), min(components[doc_id]))
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def remove_repeated_spans(
    rows: Iterable[tuple[int, str | None]], window: int
) -> list[tuple[int, list[str]]]:
    first_doc_by_ngram, deduplicated = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        tokens, duplicate_positions = words(text), set()
        for start, ngram in enumerate(ngrams(tokens, window)):
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                duplicate_positions.update(range(start, start + window))
        deduplicated.append(
            (
                doc_id,
                [
                    word
                    for position, word in enumerate(tokens)
                    if position not in duplicate_positions
                ],
            )
        )
    return deduplicated


def compute_base_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(ngrams(tokens, 3))
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams(tokens, 3))
            if trigram_counts[ngram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def compute_mix_targets(sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Allocate 150% of the total size across sources by cyclic weights 3, 1, 2, capping each at twice its size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    pending_weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while pending_weights:
        shares = {
            source: budget * weight / sum(pending_weights.values())
            for source, weight in pending_weights.items()
        }
        allocations = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        } or shares
        for source, target in allocations.items():
            targets[source], budget = float(target), budget - target
            del pending_weights[source]
    return targets


def common_subsequence_length(a: Sequence, b: Sequence) -> int:
    row = [0] * (len(b) + 1)
    for a_value in a:
        prev_row, row = row, [0]
        for position, b_value in enumerate(b):
            row.append(
                prev_row[position] + 1
                if a_value == b_value
                else max(prev_row[position + 1], row[-1])
            )
    return row[-1]
