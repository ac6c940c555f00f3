import random

import numpy as np

from forecourt.llm import jobs
from forecourt.llm.quality import (
    QualityRule,
    compute_adaptive_thresholds,
    evaluate_quality,
    filter_by_quality,
    merge_sketches,
    build_quality_sketches,
)
from tests.llm import plain
from tests.llm.support import make_documents, random_words, text
from tests.support import assert_same_rows, make_df, read_rows, collect_rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_sample_data_matches_reference_metrics_and_labels(spark, data_dir):
    results_by_id = {
        row[0]: row for row in collect_rows(jobs.quality_verdicts(spark, data_dir))
    }
    docs = read_rows(data_dir, "documents")
    assert [results_by_id[doc["doc_id"]][1:7] for doc in docs] == [
        plain.compute_base_metrics(doc["text"]) for doc in docs
    ]
    eligible_labels = [
        label
        for label in read_rows(data_dir, "labels")
        if not results_by_id[label["doc_id"]][6]
    ]
    assert (
        np.mean(
            [
                results_by_id[label["doc_id"]][7] == label["quality"]
                for label in eligible_labels
            ]
        )
        > 0.98
    )


def test_base_metrics_handle_edge_cases(spark):
    rng = random.Random(1)
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        "😀 é\xa0<\x0b&",
        "x\r\nx\n\nx\n x",
        text(random_words(1, 100_000) * 2),
    ]
    texts += [
        text(distinct_words),
        text(distinct_words[1:]),
        text(distinct_words, "x" * 50),
        text(distinct_words, "x" * 51),
    ]
    texts += ["".join(rng.choices("ab#  \n", k=80)) for _ in range(50)]
    rows = [*enumerate(texts), (3, "a a a"), (None, "a")]
    metrics_df = evaluate_quality(make_documents(spark, rows)).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *plain.compute_base_metrics(doc_text)) for doc_id, doc_text in rows],
    )


def test_thresholds_adapt_to_language_and_source(spark, as_if_large):
    def make_text(seed: int, with_symbols: bool) -> str:
        return text(
            f"#{word}" if with_symbols and position % 2 else word
            for position, word in enumerate(random_words(seed, 80))
        )

    groups = [
        ("en", "code", True),
        ("en", "news", False),
        ("en", None, False),
        ("de", "forum", False),
    ]
    rows = [
        (0, make_text(n, with_symbols), lang, source)
        for lang, source, with_symbols in groups
        for n in range(50 if with_symbols else 100)
    ]
    test_groups = [
        ("en", "code"),
        ("en", "news"),
        ("en", None),
        ("de", "rare"),
        (None, None),
    ]
    docs_df = make_documents(
        spark,
        rows
        + [
            (n, make_text(n, True), *group)
            for n, group in enumerate(test_groups, start=1)
        ],
    )
    result_df = evaluate_quality(docs_df).selectExpr(
        "doc_id", "basis", "array_contains(failed_rules, 'symbols')", "kept"
    )
    assert set(collect_rows(result_df)) == {
        (0, "source", False, True),
        (1, "source", False, True),
        (2, "source", True, False),
        (3, "source", True, False),
        (4, "language", True, False),
        (5, "corpus", True, False),
    }
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.count() == len(rows) + 1


def test_merged_sketches_match_full_sketch_and_give_accurate_quartiles(spark):
    values = np.random.default_rng(1).lognormal(3, 1, 4_000)
    metrics_df = make_df(
        spark,
        "lang string, source string, x double",
        [("en", "web", value) for value in values],
    )
    rules = [QualityRule("x", "x", least_spread=0.0, or_low=True)]
    merged_df = merge_sketches(
        *(
            build_quality_sketches(metrics_df.filter(predicate), rules)
            for predicate in ("x % 2 < 1", "x % 2 >= 1")
        )
    )
    assert_same_rows(merged_df, collect_rows(build_quality_sketches(metrics_df, rules)))
    thresholds = (
        compute_adaptive_thresholds(merged_df, rules, reach=0).first().limits["x"]
    )
    assert np.allclose(thresholds, np.quantile(values, [0.25, 0.75]), rtol=0.011)
