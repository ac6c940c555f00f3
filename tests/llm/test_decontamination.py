"""Tests for benchmark decontamination. The benchmark items and leaks added here are synthetic."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jobs
from forecourt.llm.decontamination import (
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
)
from forecourt.llm.latent import Passages, fit_latent_space
from forecourt.llm.tables import read_corpus_table
from tests.llm import plain
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_rows, collect_rows


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string, answer string", rows)
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=90), st.text("abcd", max_size=90))
def test_common_subsequence_length(a, b):
    assert common_subsequence_length(a, b) == plain.common_subsequence_length(a, b)


def test_randomised_svd_approximates_exact_svd_and_separates_topics(spark):
    rng = random.Random(1)
    topics = [random_words(topic, 6) for topic in range(3)]
    texts = [text(rng.choices(topics[i % 3], k=40)) for i in range(300)]
    corpus_df = make_df(spark, "text string", zip(texts))
    space = fit_latent_space(
        corpus_df, corpus_df.limit(0), dimensions=3, term_count=4096, fit_passages=None
    )

    passages = Passages(pa.array(texts), 4096)
    counts = np.stack(
        [np.bincount(terms, minlength=4096) for terms in passages.terms_in(slice(None))]
    )[:, 1:]
    counts = counts[:, counts.any(axis=0)]
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    assert np.allclose(
        space.singular_values,
        np.linalg.svd(counts * idf, compute_uv=False)[:3],
        rtol=0.1,
    )
    anchor, same_topic, other_topic = Passages(
        pa.array([*topics[0][:2], topics[1][0]]), 4096
    ).sum_terms(space.term_vectors)
    assert anchor @ same_topic > 0.8 * (anchor @ anchor) > 4 * abs(anchor @ other_topic)


def test_sample_data_leaks_match_brute_force_search(spark, data_dir):
    def normalise(value: str) -> str:
        return "".join(filter(str.isalnum, value.lower()))

    items = {
        item["item_id"]: normalise(item["text"])
        for item in read_rows(data_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalise(doc["text"])
        for doc in read_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    ]
    assert expected
    assert_same_rows(
        jobs.benchmark_leaks(spark, data_dir).select("doc_id", "item_id"), expected
    )


def test_paraphrase_recall_with_blockwise_search(spark, data_dir):
    rng = random.Random(2)
    items = read_rows(data_dir, "benchmark")
    rows, injected_leaks = [], set()
    for doc in read_rows(data_dir, "documents"):
        item = rng.choice(items)
        words = doc["text"].split()
        paraphrase = apply_random_edits(
            item["text"].split(), doc["doc_id"], len(item["text"].split()) // 4
        )
        midpoint = len(words) // 2
        rows.append(
            (doc["doc_id"], text(words[:midpoint], paraphrase, words[midpoint:]))
        )
        injected_leaks.add((doc["doc_id"], item["item_id"]))
    leaks_df = find_leaks(
        make_documents(spark, rows),
        read_corpus_table(spark, data_dir, "benchmark"),
        block_bytes=4_000,
    )
    assert len(
        injected_leaks & set(collect_rows(leaks_df.select("doc_id", "item_id")))
    ) >= 0.97 * len(injected_leaks)


def test_classifies_leaks_and_handles_edge_cases(spark):
    question = random_words(1, 30)
    story = random_words(2, 90)
    paraphrase = [*question[:9], "instead", *question[10:18], *random_words(3, 12)]
    items = [
        (1, text(question), "forty two"),
        (1, text(question), "forty two"),
        (2, text(story), None),
    ]
    items += [
        (3, None, "x"),
        (4, "too short", None),
        (None, text(random_words(4, 30)), None),
    ]
    rows = [
        (
            1,
            text(random_words(5, 200_000), ["“" + "”, “".join(question).upper() + "”"]),
        ),
        (2, text(random_words(6, 9), paraphrase, ["Forty-two!"])),
        (2, text(random_words(6, 9), paraphrase, ["Forty-two!"])),
        (3, text(random_words(7, 9), paraphrase, ["forty"])),
        (4, text(random_words(8, 50), story[30:55], random_words(9, 50))),
        (5, text(sorted(question))),
        (6, text(["too short"], random_words(4, 30))),
        (7, None),
        (8, ""),
        (None, text(question)),
    ]
    docs_df = make_documents(spark, rows)
    assert_same_rows(
        find_leaks(docs_df, make_benchmark(spark, items)).select(
            "doc_id", "item_id", "kind", "overlap", "has_answer"
        ),
        [
            (1, 1, "copy", 1.0, False),
            (2, 1, "paraphrase", 17 / 30, True),
            (4, 2, "excerpt", 25 / 90, False),
        ],
    )


def test_detects_item_leaked_into_a_third_of_the_corpus(spark):
    item = random_words(1, 20)
    rows = [
        (
            n,
            text(
                random_words(n + 9, n % 31),
                item if n % 3 == 0 else [],
                random_words(-n - 999, 30),
            ),
        )
        for n in range(600)
    ]
    docs_df = make_documents(spark, rows)
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [(1, text(item))]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id"), [(n,) for n in range(600) if n % 3])


def test_svd_uses_every_passage_of_large_corpus(spark):
    corpus_df = spark.range(3_000).selectExpr(
        "repeat('a b c d e f g h ', 1001) || repeat('.', int(id)) AS text"
    )
    space = fit_latent_space(
        corpus_df, corpus_df.limit(0), dimensions=1, term_count=4096
    )
    # There are three million passages, each containing all eight terms twice.
    assert np.allclose(space.singular_values, np.sqrt(3_000_000 * 8 * 2**2), rtol=0.02)


def test_latent_space_is_independent_of_partitioning(spark):
    text_expr = "repeat('a b c d e f g h' || (id % 2) || ' ', 1001) AS text"

    def fit_with_partitions(num_partitions: int):
        corpus_df = spark.range(400, numPartitions=num_partitions).selectExpr(text_expr)
        return fit_latent_space(
            corpus_df, corpus_df.limit(0), dimensions=2, term_count=4096
        )

    single_partition = fit_with_partitions(1)
    multi_partition = fit_with_partitions(8)
    assert np.allclose(
        single_partition.singular_values,
        multi_partition.singular_values,
        rtol=1e-7,
        atol=0,
    )
    assert np.allclose(
        single_partition.term_vectors, multi_partition.term_vectors, atol=1e-6
    )
