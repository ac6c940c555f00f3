"""Tests for the corpus pipeline and for invariants shared by all corpus jobs."""

import inspect
import re
from collections import Counter

import pytest

import corpus_pipeline
from forecourt.llm import jobs, latent
from tests.llm import plain
from tests.llm.support import make_documents, apply_random_edits, text, write_corpus
from tests.support import read_rows, collect_rows

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
]
JOBS = [
    job
    for job in JOBS
    if not job.__name__.startswith("_")
    and "data_dir" in inspect.signature(job).parameters
]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_runs_on_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        jobs.document_licences,
        jobs.quality_verdicts,
        jobs.source_mix,
        jobs.document_shards,
    ],
)
def test_plan_has_no_python_operators_or_cross_joins(spark, small_dir, capsys, job):
    job(spark, small_dir).explain("formatted")
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|CartesianProduct|NestedLoop",
        capsys.readouterr().out,
    )


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    docs, items = read_rows(small_dir, "documents"), read_rows(small_dir, "benchmark")
    longest_doc_words = max((doc["text"].split() for doc in docs), key=len)
    # Synthetic documents: no letters, null text, a near-duplicate and a benchmark leak.
    extra_texts = {
        -1: "12 34",
        -2: None,
        -3: text(apply_random_edits(longest_doc_words, 1, 3)),
        -4: f"Hello. {items[0]['text']}",
    }
    docs += [
        {"doc_id": doc_id, "text": doc_text} for doc_id, doc_text in extra_texts.items()
    ]
    input_dir = write_corpus(tmp_path / "in", documents=docs, benchmark=items)
    result_df = corpus_pipeline.run(spark, input_dir, tmp_path / "out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.columns == COLUMNS for stage_df in stage_dfs)

    language_filtered, deduplicated, decontaminated = (
        dict(collect_rows(stage_df.select("doc_id", "text")))
        for stage_df in stage_dfs[:3]
    )
    assert {-1, -2} <= {doc["doc_id"] for doc in docs} - set(language_filtered) and len(
        language_filtered
    ) > 0.98 * len(docs)
    assert (
        set(deduplicated)
        == {
            component_id
            for *_, component_id in plain.find_similarity_components(
                language_filtered, 5, "0.8"
            )
        }
        < set(language_filtered)
    )
    assert set(decontaminated) == {
        doc_id
        for doc_id, doc_text in deduplicated.items()
        if not any(item["text"] in doc_text for item in items)
    }
    assert -4 in deduplicated and -4 not in decontaminated

    copy_counts = Counter(collect_rows(stage_dfs[3]))
    assert {row[0] for row in copy_counts} <= set(decontaminated) and set(
        copy_counts.values()
    ) == {1, 2}
    assert Counter(collect_rows(result_df.select(COLUMNS))) == copy_counts
    assert (
        result_df.select("shard", "position").distinct().count() == copy_counts.total()
    )


def test_stages_handle_edge_cases_and_conflicting_columns(spark, tmp_path):
    long_text = text(f"word{i}" for i in range(50_000))
    docs_df = make_documents(
        spark,
        [
            (1, "same row", "en"),
            (1, "same row", "en"),
            (None, "no id"),
            (2, long_text),
            (3, ""),
        ],
    )
    input_columns = docs_df.columns
    input_dir = write_corpus(tmp_path)
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = apply_stage(spark, docs_df, input_dir)
    assert {doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))} == {
        1,
        2,
        None,
    }


def test_decontamination_fits_on_every_document_of_large_corpus(
    spark, tmp_path, monkeypatch
):
    row_counts, original_tally = [], latent.tally

    def tally_spy(df, *args):
        row_counts.append(df.count())
        return original_tally(df, *args)

    monkeypatch.setattr(latent, "tally", tally_spy)
    text_expr = "repeat('a b c d e f g h ', 1001) || id AS text"
    docs_df = spark.range(2_200).selectExpr("id AS doc_id", text_expr)
    assert (
        corpus_pipeline.decontaminate(spark, docs_df, write_corpus(tmp_path)).count()
        == 2_200
    )
    assert row_counts == [2_200, 2_200]
