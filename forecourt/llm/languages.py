"""Language identification that labels the spans of mixed-language text.

A word's script determines its candidate languages. These are scored by naive Bayes over character unigrams and
trigrams, and the Viterbi algorithm picks the best labels for the whole text given a penalty per language switch.
"""

import sys
import unicodedata
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tasks import (
    Columns,
    select_id_and_text,
    build_list_array,
    map_chunks,
    tally,
    exclude_documents,
    working_tables,
)
from forecourt.llm.words import enumerate_runs, find_run_starts

UNDETERMINED = "und"

# The Unicode blocks of each script. Letters outside all of them are treated as one additional script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER, _MARK, _OTHER_SCRIPT = 0, 1, 2
_SCRIPT_CODES = _OTHER_SCRIPT + 1 + len(SCRIPT_RANGES)

_FEATURE_BITS = 16
_SMOOTHING = 1e-7
# A language is a candidate for a script that accounts for at least this fraction of its training letters.
_MIN_SCRIPT_FRACTION = 0.02
# In log-odds. Caps the penalty from any single word, such as a name, unless its script does not match the language.
_MAX_WORD_EVIDENCE = 6.0
_SCRIPT_MISMATCH_PENALTY = 1_000.0
_PREDICTIONS_SCHEMA = "doc_id bigint, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


class LanguageModel(NamedTuple):
    """Feature log-probabilities and supported scripts for each language, most frequent language first."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the full text of every row of ``labelled_docs (text, lang)`` where both columns are non-null.

    Rows are not deduplicated. A language without any letters is omitted. The model takes 256 kB per language and is
    broadcast to every executor, so more than ``max_languages`` distinct labels raise a ``ValueError``.
    """
    train_df = labelled_docs.filter("text IS NOT NULL AND lang IS NOT NULL").select(
        _valid_utf8_text(), F.col("lang").cast("string")
    )
    languages = sorted(
        row.lang
        for row in train_df.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    with working_tables(train_df.sparkSession):
        script_table = train_df.sparkSession.sparkContext.broadcast(
            _build_script_table()
        )
        count_features = partial(
            _count_features, languages=languages, script_table=script_table
        )
        counts = tally(
            train_df,
            count_features,
            (len(languages), _SCRIPT_CODES + (1 << _FEATURE_BITS)),
            np.int64,
        )
        script_table.destroy()
    letter_counts = counts[:, :_SCRIPT_CODES].sum(axis=1)
    lang_indices = [
        index
        for index in np.argsort(-letter_counts, kind="stable")
        if letter_counts[index]
    ]
    frequencies = counts[lang_indices] / letter_counts[lang_indices, None]
    return LanguageModel(
        [languages[index] for index in lang_indices],
        np.log(frequencies[:, _SCRIPT_CODES:] + _SMOOTHING).astype(np.float32),
        frequencies[:, :_SCRIPT_CODES] >= _MIN_SCRIPT_FRACTION,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Predict languages over the full text of each row of ``docs (doc_id, text)``, using only the text.

    The result is ``und``, with score 0 and no spans, if the text is null or has no letters, or if the model has no
    languages. Words in a script unknown to the model take their neighbours' label and add nothing to the
    score. Ties go to the language with the most training text. Other columns are ignored.

    Args:
        switch_penalty: the log-odds cost of switching language between two words.

    Returns:
        For each row, including duplicates: ``doc_id``; ``lang_pred``, the language of most of its letters; ``score``,
        the fraction of letters in that language times its probability for them; and ``spans`` of
        ``(start, end, lang)`` as zero-based code point offsets, end exclusive.
    """
    with working_tables(docs.sparkSession) as scope:
        tables = docs.sparkSession.sparkContext.broadcast(
            (_build_script_table(), *model)
        )
        predict = partial(
            _predict_languages, tables=tables, switch_penalty=switch_penalty
        )
        predictions = scope.keep(
            map_chunks(
                select_id_and_text(docs).select("doc_id", _valid_utf8_text()),
                predict,
                _PREDICTIONS_SCHEMA,
            )
        )
        tables.destroy()
        return predictions


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep the rows of ``docs`` that are mostly in one of ``languages`` (by default, any language in the model).

    All columns are preserved. Rows that share an id, including a null id, are all dropped if any of them is rejected.
    """
    is_accepted = F.col("lang_pred").isin(languages or model.languages) & (
        F.col("score") >= min_score
    )
    return exclude_documents(docs, identify_languages(docs, model).filter(~is_accepted))


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi label for each row of ``scores``, which concatenates sequences of the given ``lengths``.

    Sequences are decoded as a batch, longest first, so each step is one vectorized operation on those still active.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps, ranks = enumerate_runs(active_counts)
    step_order = (np.cumsum(lengths) - lengths)[longest_first][ranks] + steps
    step_ranges = list(
        zip((np.cumsum(active_counts) - active_counts).tolist(), active_counts.tolist())
    )

    # Score of the best path to each label, relative to the best overall. Switching caps the gap at the penalty.
    path_scores = scores.T.take(step_order, axis=1)
    prev_scores = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for start, count in step_ranges:
        step_scores = path_scores[:, start : start + count]
        step_scores += prev_scores[:, :count]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -switch_penalty)

    labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= -switch_penalty
    next_labels = labels[:0]
    positions = np.arange(len(labels))
    for start, count in reversed(step_ranges):
        continuing = slice(start, start + len(next_labels))
        np.copyto(
            labels[continuing],
            next_labels,
            where=keeps_label[next_labels, positions[continuing]],
        )
        next_labels = labels[start : start + count]
    result = np.empty_like(labels)
    result[step_order] = labels
    return result


class _ScriptTokens:
    """A batch of texts tokenized into words, each a run of same-script letters and their combining marks.

    Attributes:
        rows, starts, sizes, scripts: each word's row index, code point offset in its text, length and script.
        features: two arrays with a value per letter: its unigram hash, and the hash of the trigram centred on it.
    """

    def __init__(self, texts: pa.Array, script_table: np.ndarray):
        texts = pc.utf8_lower(texts.fill_null(""))
        code_points = np.frombuffer(
            " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        scripts = script_table[code_points]
        if (scripts == _MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.arange(len(code_points)) * (scripts != _MARK))
            ]
        is_letter = scripts != _NO_LETTER
        run_starts = find_run_starts(scripts)
        is_word = is_letter[run_starts]
        starts = run_starts[is_word]
        self.sizes = np.diff(run_starts, append=len(code_points))[is_word]
        self.scripts = scripts[starts]
        text_sizes = pc.utf8_length(texts).to_numpy() + 1
        text_ends = np.cumsum(text_sizes)
        self.rows = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(starts, text_ends), prepend=0),
        )
        self.starts = starts - (text_ends - text_sizes + 1)[self.rows]

        # Multiplicative hashing with the 32-bit xxHash primes.
        unigrams = code_points * is_letter * np.uint32(0x9E3779B1)
        trigrams = (unigrams[:-2] * np.uint32(0x85EBCA77) + unigrams[1:-1]) * np.uint32(
            0xC2B2AE3D
        ) + unigrams[2:]
        self.features = [
            (hashes >> (32 - _FEATURE_BITS))[is_letter[1:-1]].astype(np.intp)
            for hashes in (unigrams[1:-1], trigrams)
        ]


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script code."""
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    categories = np.frombuffer(categories.encode(), np.uint8)
    scripts = np.full(len(categories), _OTHER_SCRIPT, np.uint8)
    for code, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in ranges:
            scripts[first : last + 1] = code
    scripts[categories != ord("L")] = _NO_LETTER
    scripts[categories == ord("M")] = _MARK
    return scripts


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _count_features(
    counts: np.ndarray,
    piece: pa.RecordBatch,
    languages: list[str],
    script_table: Broadcast,
) -> None:
    for language in pc.unique(piece["lang"]).to_pylist():
        words = _ScriptTokens(
            piece["text"].filter(pc.equal(piece["lang"], language)), script_table.value
        )
        lang_counts = counts[languages.index(language)]
        np.add.at(lang_counts, words.scripts, words.sizes)
        for features in words.features:
            lang_counts[_SCRIPT_CODES:] += np.bincount(
                features, minlength=1 << _FEATURE_BITS
            )


def _score_words(words: _ScriptTokens, model: LanguageModel) -> np.ndarray:
    """Return each word's log-odds per language, relative to its best language. All are 0 for an unknown script."""
    word_offsets = np.cumsum(words.sizes) - words.sizes
    candidates = model.scripts[:, words.scripts]
    scores = np.full(candidates.shape, np.finfo(np.float32).min)
    for language in np.flatnonzero(candidates.any(axis=1)):
        letter_scores = sum(
            model.weights[language].take(features) for features in words.features
        )
        np.copyto(
            scores[language],
            np.add.reduceat(letter_scores, word_offsets),
            where=candidates[language],
        )
    min_scores = np.where(
        candidates,
        np.float32(-_MAX_WORD_EVIDENCE),
        np.float32(-_SCRIPT_MISMATCH_PENALTY),
    )
    return np.maximum(scores - scores.max(axis=0), min_scores).T


def _predict_languages(
    piece: pa.RecordBatch, tables: Broadcast, switch_penalty: float
) -> Columns:
    script_table, *model_fields = tables.value
    model = LanguageModel(*model_fields)
    num_rows = len(piece)
    words = _ScriptTokens(piece["text"], script_table)
    if not (model.languages and len(words.rows)):
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
        return {
            "doc_id": piece["doc_id"],
            **{name: [value] * num_rows for name, value in defaults.items()},
        }

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, values, num_rows)

    scores = _score_words(words, model)
    labels = viterbi_decode(
        scores, np.bincount(words.rows, minlength=num_rows), switch_penalty
    )
    letter_counts = np.zeros((num_rows, len(model.languages)), np.int64)
    recognised_letters = words.sizes * model.scripts[labels, words.scripts]
    np.add.at(
        letter_counts.ravel(),
        words.rows * len(model.languages) + labels,
        recognised_letters,
    )
    main_lang = letter_counts.argmax(axis=1)
    total_letters = sum_per_text(words.sizes)
    log_odds = np.stack(
        [
            sum_per_text(lang_scores)
            for lang_scores in scores.T * (labels == main_lang[words.rows])
        ],
        axis=1,
    )
    odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
    probability = odds[np.arange(num_rows), main_lang] / odds.sum(axis=1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    first_words = find_run_starts(words.rows, labels)
    span_ends = np.maximum.reduceat(words.starts + words.sizes, first_words)
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words].astype(np.int32),
            span_ends.astype(np.int32),
            lang_names.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    return {
        "doc_id": piece["doc_id"],
        "lang_pred": lang_names.take(
            np.where(total_letters > 0, main_lang, len(model.languages))
        ),
        "score": probability * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        "spans": build_list_array(
            spans, np.bincount(words.rows[first_words], minlength=num_rows)
        ),
    }
