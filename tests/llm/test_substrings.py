import random

from forecourt.llm import jobs
from forecourt.llm.substrings import remove_duplicate_spans, find_duplicate_spans
from tests.llm import plain
from tests.llm.support import (
    assert_matches_reference_sql,
    make_documents,
    apply_random_edits,
    random_words,
    text,
)
from tests.support import assert_same_rows, collect_rows


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    result = collect_rows(
        remove_duplicate_spans(make_documents(spark, rows), window, **options)
    )
    assert all(
        len(plain.words(deduplicated_text)) == original_count - removed_count
        for _, deduplicated_text, original_count, removed_count in result
    )
    expected = [
        (doc_id, text(words))
        for doc_id, words in plain.remove_repeated_spans(rows, window)
    ]
    assert_same_rows([(row[0], text(plain.words(row[1]))) for row in result], expected)


def test_sample_data_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(spark, jobs.repeated_passage_removal, data_dir)


def test_handles_small_vocabulary_with_shared_prefixes(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        (rng.randrange(150), text(rng.choices(["a", "aa", "é"], k=rng.randrange(40))))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, rows, 7, shard_words=60)


def test_handles_heavy_duplication_and_long_documents(spark, as_if_large):
    passage = random_words(1, 80)
    long_passage = random_words(2, 150_000)
    rows = [
        (
            doc_id,
            text(
                random_words(doc_id % 7, 5),
                apply_random_edits(passage, doc_id % 90, doc_id % 3),
            ),
        )
        for doc_id in range(600)
    ]
    rows += [
        (-1, text(long_passage)),
        (700, text(apply_random_edits(long_passage, 1, 300))),
        (701, "la " * 5_000),
        (702, "la " * 3_000 + "end"),
    ]
    assert_matches_brute_force(spark, rows, 13, shard_words=5_000)


def test_handles_edge_cases_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "x\ny  a\tb c z\n"),
        (3, " a b C  a b "),
        (4, "q r s q r s"),
    ]
    rows += [(5, None), (6, ""), (7, "b c d"), (8, "y a b c d w"), (None, "a b c")]
    docs_df = make_documents(spark, rows)
    assert_same_rows(
        remove_duplicate_spans(docs_df, window=3),
        [
            (1, "a b c d", 4, 0),
            (1, "a b c d", 4, 0),
            (2, "x\ny  z\n", 6, 3),
            (3, " a b C  a b ", 5, 0),
        ]
        + [(4, "q r s q r s", 6, 0), (5, None, 0, 0), (6, "", 0, 0), (7, "", 3, 3)]
        + [(8, "w", 6, 5), (None, "a b c", 3, 0)],
    )


def test_duplicate_span_references_lowest_doc_id(spark):
    passage = text(random_words(1, 13))
    spans_df = find_duplicate_spans(
        make_documents(
            spark, [(30, f"x y {passage}"), (10, f"{passage} z"), (20, passage)]
        )
    )
    assert_same_rows(spans_df.drop("text_hash"), [(30, 2, 15, 10), (20, 0, 13, 10)])
