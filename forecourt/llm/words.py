"""Words: as column expressions, and as arrays for a whole batch of texts at once."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_ASCII_WHITESPACE = string.whitespace.encode()
_ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translations that decide what a word is: a run of bytes that are not turned into spaces.
CASE_PRESERVING_TABLE = bytes.maketrans(
    _ASCII_WHITESPACE, b" " * len(_ASCII_WHITESPACE)
)
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
ALPHANUMERIC_TABLE = bytes.maketrans(
    _ASCII_NON_ALPHANUMERIC, b" " * len(_ASCII_NON_ALPHANUMERIC)
).lower()

# The odd constants of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def split_words(text: Column | str) -> Column:
    """The words of a text, which are separated by ASCII white space. A null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


class TokenizedBatch:
    """The words of a batch of texts, numbered through the batch.

    Attributes:
        data: all texts, translated, with two spaces between one and the next.
        starts, ends: the byte range of each word in ``data``.
        firsts: the number of each text's first word.
        counts: the words in each text.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation: bytes = CASE_PRESERVING_TABLE,
    ):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        self.data = b"  ".join([b"", *texts.to_pylist(), b" " * 8]).translate(
            translation
        )
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        totals = np.searchsorted(
            self.starts, np.cumsum(pc.binary_length(texts).to_numpy() + 2)
        )
        self.counts = np.diff(totals, prepend=0)
        self.firsts = totals - self.counts

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_hash64(
            lengths.view(np.uint64) * _STEP
            + (eight_bytes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        longer = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            left = lengths[longer] - offset
            chunk = (
                eight_bytes[self.starts[longer] + offset]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix_hash64(hashes[longer] + chunk)
            longer = longer[left > 8]
        hashes[longer] = [
            xxhash.xxh3_64_intdigest(self.text(word, word + 1)) for word in longer
        ]
        return hashes

    def text(self, first: int, end: int) -> bytes:
        """The words from ``first`` up to, but without, ``end``."""
        return self.data[self.starts[first] : self.ends[end - 1]]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For every run of ``width`` words within one text: that text's number, and the number of its first word."""
        rows, offsets = enumerate_runs(np.maximum(self.counts - width + 1, 0))
        return rows, self.firsts[rows] + offsets

    def padded(self, values: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """One value per word, with zeros after each text's so that it fills its number of ``slots``."""
        padding = slots - self.counts
        result = np.zeros(slots.sum(), values.dtype)
        result[
            np.arange(len(values))
            + np.repeat(np.cumsum(padding) - padding, self.counts)
        ] = values
        return result


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive runs of the given lengths, each element's run and its position in that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of ``keys``, arrays of one length, differs from the position before."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def rolling_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``combine`` over every ``width`` consecutive values."""
    result = values[: max(len(values) - width + 1, 0)].copy()
    for shift in range(1, width):
        combine(result, values[shift : shift + len(result)], out=result)
    return result


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, which depends on their order."""
    result = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for shift in range(1, width):
        result *= _STEP
        result += hashes[shift : shift + len(result)]
    return mix_hash64(result)
