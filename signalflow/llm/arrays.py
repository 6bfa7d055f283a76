"""Vectorised tokenization, shingling and grouping helpers for a task's Arrow batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per chunk, which bounds Python worker memory usage.
CHUNK_BYTES = 3 * 2**20

# Byte translation table that lowercases A-Z and maps ASCII whitespace to spaces.
LOWER_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()

# Bit masks selecting the lowest 0 to 8 bytes of a 64-bit integer.
BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Flattened word hashes, 8-byte prefixes and byte lengths, plus each text's word count."""

    hashes: np.ndarray
    heads: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about `CHUNK_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    starts = run_starts((np.cumsum(sizes) - sizes) // CHUNK_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def document_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the `doc_id` and `text` columns in size-bounded chunks. `doc_id` must not be null."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        texts = batch["text"]
        for chunk in text_chunks(texts):
            yield doc_ids[chunk], texts[chunk]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset in its segment, given the lengths of consecutive segments."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def sum_by(group_ids: np.ndarray, amounts: np.ndarray, size: int) -> np.ndarray:
    """Sum `amounts` by group ID, preserving the dtype."""
    sums = np.zeros(size, amounts.dtype)
    np.add.at(sums, group_ids, amounts)
    return sums


def split_words(texts: pa.Array, translation: bytes = LOWER_CASE) -> TokenizedTexts:
    """Apply the byte translation table, split on spaces and hash each word."""
    encoded = to_utf8_bytes(texts)
    buffer = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
    )
    starts, ends = (
        (np.flatnonzero(np.diff(buffer != ord(" "))) + 1).reshape(-1, 2).T.copy()
    )
    sizes = ends - starts
    windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    prefixes = windows[starts] & BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = splitmix64(prefixes) + sizes.view(np.uint64)

    extra_blocks = (sizes - 1) // 8
    long_words = np.flatnonzero(extra_blocks)
    word_idx = np.repeat(long_words, extra_blocks[long_words])
    offsets = 8 * places(extra_blocks[long_words]) + 8
    blocks = (
        windows[starts[word_idx] + offsets]
        & BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, word_idx, splitmix64(splitmix64(blocks) + offsets.view(np.uint64))
    )

    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    return TokenizedTexts(
        hashes, prefixes, sizes, np.diff(np.searchsorted(starts, text_ends), prepend=0)
    )


def shingle_sets(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated `width`-word shingle hashes and their count.

    A text with fewer than `width` words produces a single shingle of all its words, if it has any.
    """
    remaining = np.repeat(words.per_text, words.per_text) - places(words.per_text)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    shingles = splitmix64(words.hashes)
    for i in range(1, width):
        shingles = splitmix64(
            shingles + padded[i : i + len(remaining)] * (remaining > i)
        )
    shingles = shingles[
        remaining >= np.repeat(np.minimum(words.per_text, width), words.per_text)
    ]

    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    starts = np.cumsum(counts) - counts
    for start, count in zip(starts.tolist(), counts.tolist()):
        shingles[start : start + count].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[starts[counts > 0]] = True
    return shingles[is_first], np.bincount(
        owners(counts)[is_first], minlength=len(counts)
    )
