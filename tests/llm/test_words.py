import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import tasks
from forecourt.llm.words import TokenizedBatch, rolling_hashes
from tests.llm import plain

fragments = st.sampled_from(
    [" ", "\t", "\n", "\x0b", "\xa0", "\x00", "a", "A", "é", "😀", "eight ch", "x" * 31]
)
texts = st.lists(st.none() | st.lists(fragments).map("".join), min_size=1)


@settings(deadline=None, database=None, derandomize=True)
@given(texts, st.integers(1, 4))
def test_rolling_hashes_match_iff_ngrams_match(values, window_size):
    batch = TokenizedBatch(pa.array(["skipped", *values], pa.string()).slice(1))
    assert batch.counts.tolist() == [len(plain.words(value)) for value in values]
    expected = [
        ngram
        for value in values
        for ngram in plain.ngrams(plain.words(value), window_size)
    ]
    hashes = rolling_hashes(batch.hashes(), window_size)[
        batch.windows(window_size)[1]
    ].tolist()
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_chunk_size_is_bounded_except_for_oversized_rows():
    batch = pa.record_batch({"text": ["x" * 100_000] * 50 + ["y" * 5_000_000]})
    chunks = list(tasks.iter_chunks([batch, batch.slice(0, 0)]))
    assert (
        pa.Table.from_batches(chunks)["text"].to_pylist() == batch["text"].to_pylist()
    )
    assert all(
        len(chunk) == 1 or chunk.nbytes < 2 * tasks.CHUNK_BYTES for chunk in chunks
    )


def test_tally_sums_counts_across_partitions(spark):
    def update_counts(acc, chunk):
        np.add.at(acc, chunk["id"].to_numpy() % len(acc), 1)

    counts = tasks.tally(
        spark.range(100_000, numPartitions=20), update_counts, (40_000,), np.int64
    )
    assert counts.tolist() == [3] * 20_000 + [2] * 20_000
