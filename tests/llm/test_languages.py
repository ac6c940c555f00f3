import itertools
import zlib

import numpy as np
import pytest

from forecourt.llm import jobs
from forecourt.llm.languages import (
    viterbi_decode,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import make_documents, write_corpus
from tests.support import assert_same_rows, read_rows, collect_rows

# Synthetic sentences, one per language.
SENTENCES = {
    "en": "the weather with which they thought through the night was nothing worth the watching",
    "de": "zwischen schönen büchern sitzt ein junger mann und zeichnet",
    "ru": "вчера вечером мы долго гуляли по старому городу",
    "hi": "आज सुबह हम बाज़ार गए",
}


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, sentence, language) for language, sentence in SENTENCES.items()]
    return train_language_model(
        make_documents(
            spark, [*rows, (2, None, "xx"), (3, "123", "yy"), (4, "unlabelled", None)]
        )
    )


@pytest.mark.parametrize("penalty", [0.0, 0.7, 50.0])
def test_viterbi_matches_brute_force_search(penalty):
    lengths = np.array([3, 0, 6, 1, 6, 2, 0])
    scores = np.random.default_rng(1).normal(size=(lengths.sum(), 3))

    def find_best_path(doc_scores: np.ndarray) -> tuple:
        paths = itertools.product(range(3), repeat=len(doc_scores))
        return max(
            paths,
            key=lambda path: sum(map(np.take, doc_scores, path))
            - penalty * np.count_nonzero(np.diff(path)),
        )

    expected = [
        label
        for doc_scores in np.split(scores, np.cumsum(lengths))
        for label in find_best_path(doc_scores)
    ]
    assert viterbi_decode(scores, lengths, penalty).tolist() == expected


def test_held_out_accuracy(spark, data_dir):
    ground_truth = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(data_dir, "documents")
    }
    predictions = jobs.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(ground_truth)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, "word", "secret" if is_held_out(n) else "en" if n < 2 else None)
        for n in range(40)
    ]
    predictions_df = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).select("lang_pred")
    assert set(collect_rows(predictions_df)) == {("en",)}


def test_segments_mixed_language_text_into_spans(spark, model):
    parts = [
        ("en", SENTENCES["en"].upper() + " schönen the night"),
        ("de", SENTENCES["de"]),
    ]
    parts += [("ru", "мы"), ("hi", "बाज़ार")]
    mixed_text = "😀 " + ". ".join(part for _, part in parts) + "!"
    prediction = (
        identify_languages(
            make_documents(spark, [(1, "before"), (2, mixed_text)]), model
        )
        .filter("doc_id = 2")
        .first()
    )
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert prediction.lang_pred == "en" and 0.5 < prediction.score < 0.65


def test_handles_edge_cases(spark, model):
    assert model.languages == list(SENTENCES)
    long_text = "вчера " * 1_000 + (SENTENCES["de"] + " ") * 10_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \N{COMBINING ACUTE ACCENT}"),
        (4, "ελληνικά"),
        (5, long_text),
    ]
    rows += [(None, "мы")] * 2
    predictions_df = identify_languages(make_documents(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "round(score, 2)"
    )
    undetermined = [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    assert_same_rows(
        predictions_df,
        [
            *undetermined,
            (4, "en", 0.0),
            (5, "de", 0.99),
            (None, "ru", 1.0),
            (None, "ru", 1.0),
        ],
    )


def test_predicts_undetermined_without_training_data(spark):
    docs_df = make_documents(spark, [(1, "words", None)])
    assert_same_rows(
        identify_languages(docs_df, train_language_model(docs_df)).drop("spans"),
        [(1, "und", 0.0)],
    )


def test_filter_keeps_only_documents_mostly_in_an_allowed_language(spark, model):
    rows = [
        (1, SENTENCES["de"] + " " + SENTENCES["ru"]),
        (2, " ".join(SENTENCES.values())),
        (3, "42"),
        (4, "आज"),
    ]
    docs_df = make_documents(spark, [*rows, (None, None)])
    filtered_df = filter_by_language(docs_df, model, languages=["en", "de", "ru"])
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "score"), [(1, "own")])
