from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm import jobs
from forecourt.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from forecourt.session import session_settings
from tests.llm import plain
from tests.llm.support import make_documents, write_corpus
from tests.support import assert_same_rows, make_df, read_rows, collect_rows


def test_targets_match_reference_and_sampled_sizes_approximate_them(spark, data_dir):
    docs = {
        doc["doc_id"]: (doc["source"], len(plain.words(doc["text"])))
        for doc in read_rows(data_dir, "documents")
    }
    source_sizes = Counter()
    sampled_sizes = Counter()
    mix_rows = collect_rows(jobs.source_mix(spark, data_dir))
    for doc_id, *_, sampled_words, _ in mix_rows:
        source_sizes[docs[doc_id][0]] += docs[doc_id][1]
        sampled_sizes[docs[doc_id][0]] += sampled_words
    targets = plain.compute_mix_targets(source_sizes)
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, (source, size) in docs.items()
    ]
    assert_same_rows([row[:4] for row in mix_rows], expected)
    assert sampled_sizes == pytest.approx(targets, rel=0.25)
    assert all(
        abs(copies - target / source_size) < 1
        for _, _, source_size, target, _, copies in mix_rows
    )


def test_handles_edge_cases_and_redistributes_excess_budget(spark, tmp_path):
    texts = {
        "Z": "a",
        "a": "b " * 99_000,
        "b": None,
        "é": "c " * 1_000,
        None: "d " * 100_000,
    }
    rows = [
        (doc_id, doc_text, None, source)
        for doc_id, (source, doc_text) in enumerate(texts.items())
    ]
    mix_df = jobs.source_mix(
        spark, write_corpus(tmp_path, documents=[*rows, (9, "", None, "Z")])
    )
    uncapped_target = (1.5 * 200_001 - 2 - 2_000) / 2
    assert_same_rows(
        mix_df.select("doc_id", "size", "source_size", "target"),
        [
            (0, 1, 1, 2.0),
            (1, 99_000, 99_000, uncapped_target),
            (2, 0, 0, 0.0),
            (3, 1_000, 1_000, 2_000.0),
        ]
        + [(4, 100_000, 100_000, uncapped_target), (9, 0, 1, 2.0)],
    )


def test_fractional_sampling_is_deterministic(spark, as_if_large):
    rows = [(doc_id, "x", None, "abcc"[doc_id % 4]) for doc_id in range(8_000)]
    docs_df = make_documents(spark, [*rows, rows[0], (None, "no id", None, "a")])
    plan = plan_mix(
        docs_df, named_weights({"a": 9, "b": 1}), total_share=0.625, size=F.lit(1)
    )
    mixed_df = mix_sources(docs_df, plan)
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter(collect_rows(mixed_df.select("doc_id", "source")))
    assert {
        count
        for (doc_id, source), count in copy_counts.items()
        if source == "a" and doc_id != 0
    } == {2, 3}
    assert copy_counts[0, "a"] in (4, 6)
    assert Counter(source for _, source in copy_counts.elements()) == pytest.approx(
        {"a": 4_500, "b": 500}, abs=70
    )
    assert (
        Counter(
            collect_rows(
                mix_sources(docs_df.repartition(5), plan).select("doc_id", "source")
            )
        )
        == copy_counts
    )
    assert (
        Counter(
            collect_rows(mix_sources(docs_df, plan, seed=1).select("doc_id", "source"))
        )
        != copy_counts
    )


def test_cyclic_weights_use_global_rank_across_partitions(spark):
    names = sorted(f"s{i}" for i in range(500))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights_df = cyclic_weights([3, 1, 2])(
            make_df(spark, "source string", zip([None, *reversed(names)]))
        )
    assert_same_rows(
        weights_df,
        [(name, (3, 1, 2)[rank % 3]) for rank, name in enumerate([*names, None])],
    )
