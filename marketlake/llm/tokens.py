"""Vectorized tokenization of text batches into hashed words and n-grams.

Words and n-grams are represented as 64-bit hashes, so two distinct values collide about once in
10^19 comparisons. Null text produces no tokens.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text processed per chunk. The intermediate arrays are about 20 times larger.
PIECE_BYTES = 2 << 20

# Byte class lookup tables. A token is a run of bytes of the same class; class 0 is a delimiter.
_BLANKS = b" \t\n\x0b\x0c\r"
NON_BLANKS = bytes(byte not in _BLANKS for byte in range(256))
WORDS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORDS_AND_MARKS = bytes(WORDS[byte] or 2 * NON_BLANKS[byte] for byte in range(256))

# Non-ASCII whitespace and punctuation, which would otherwise be treated as letters.
_WIDE_MARKS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF1F}]"
# Kana and CJK ideographs, which are written without spaces between words.
_UNSPACED = r"([\x{3040}-\x{30FF}\x{3400}-\x{9FFF}])"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Sequences:
    """A ragged array of hashes, in which text ``i`` occupies ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    @classmethod
    def of(cls, *sequences: np.ndarray) -> "Sequences":
        hashes = np.concatenate([np.empty(0, np.uint64), *sequences])
        return cls(
            hashes, lengths_to_offsets([len(sequence) for sequence in sequences])
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def ngrams(self, width: int, keep_short: bool = False) -> "Sequences":
        """Hash all n-grams of length ``width``.

        With ``keep_short``, a non-empty text shorter than ``width`` produces a single n-gram.
        """
        lengths = self.lengths
        counts = np.maximum(lengths - width + 1, keep_short & (lengths > 0))
        bounds = lengths_to_offsets(counts)
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        ngram_hashes = self.hashes.copy()
        for offset in range(1, width):
            short_text_starts = self.bounds[:-1][(lengths > 0) & (lengths <= offset)]
            short_text_hashes = ngram_hashes[short_text_starts]
            ngram_hashes *= _ODD
            ngram_hashes += padded[offset : offset + len(ngram_hashes)]
            ngram_hashes[short_text_starts] = short_text_hashes
        starts = np.arange(bounds[-1]) + np.repeat(
            self.bounds[:-1] - bounds[:-1], counts
        )
        return Sequences(splitmix64(ngram_hashes[starts]), bounds)

    def distinct(self) -> "Sequences":
        """Sort and deduplicate each sequence."""
        hashes = self.hashes.copy()
        for start, end in pairwise(self.bounds.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[self.bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Sequences(
            hashes[unique_indices], np.searchsorted(unique_indices, self.bounds)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array matching the Spark type ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.hashes.view(np.int64)
        )


@dataclass(frozen=True)
class Utf8:
    """A buffer of UTF-8 texts, each preceded by a space, with ``bounds`` as in :class:`Sequences`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Utf8":
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad with trailing spaces so the last word can be read eight bytes at a time.
        data = b" ".join([b"", *encoded, b" " * 8])
        return cls(data, lengths_to_offsets([len(text) + 1 for text in encoded]))

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask by mapping each byte through a lookup table of zeros and ones."""
        return np.frombuffer(self.data.translate(table), bool)

    def tokens(self, table: bytes) -> Sequences:
        """Split the texts into hashed tokens using a byte class lookup table."""
        starts, lengths = self.spans(table)
        return Sequences(
            self.hash(starts, lengths), np.searchsorted(starts, self.bounds)
        )

    def spans(self, table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and byte length of each token."""
        byte_classes = np.frombuffer(self.data.translate(table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] > 0)
        return boundaries[token_indices], np.diff(boundaries)[token_indices]

    def hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the bytes of each span."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        first_chunk = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        hashes = splitmix64(first_chunk + lengths.view(np.uint64) * _ODD)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for index in pending.tolist():
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + lengths[index]]
            )
        return hashes


def normalize_texts(texts: pa.Array) -> Utf8:
    """Lowercase texts, replace non-ASCII punctuation with spaces and space out CJK characters."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_MARKS, " ")
    return Utf8.of(pc.replace_substring_regex(normalized, _UNSPACED, r" \1 "))


def shingle_sets(texts: pa.Array, width: int) -> Sequences:
    """Return the distinct shingles of ``width`` whitespace-separated words, ignoring ASCII case."""
    words = Utf8.of(pc.ascii_lower(texts)).tokens(NON_BLANKS)
    return words.ngrams(width, keep_short=True).distinct()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each value."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search for each value, returning its insertion index and whether it was found."""
    indices = np.searchsorted(sorted_array, values)
    if not len(sorted_array):
        return indices, np.zeros(indices.shape, bool)
    return indices, sorted_array.take(indices, mode="clip") == values


def rebatch_by_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about :data:`PIECE_BYTES` of ``text``."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _slice_by_bytes(batch["text"]))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of about :data:`PIECE_BYTES` of text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _slice_by_bytes(texts)]
        )

    return arrow_udf(apply, return_type)


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
        // PIECE_BYTES
    )
    split_points = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(texts)])
    ]
