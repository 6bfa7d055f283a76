"""Edit distance fingerprints from random walks (Chakraborty, Goldenberg and Koucký, 2016).

A walk emits the character at its pointer, then stays or advances according to a random bit
determined by the step and that character. All texts share the same random bits, so the walks of
two similar texts resynchronize soon after an edit: k edits change about k squared output
characters. A fingerprint samples the output of several such walks. Texts that match on a full
band of samples become candidate pairs, which are then verified by exact edit distance.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalflow.llm.arrays import splitmix64, to_utf8_bytes
from signalflow.llm.linking import Matcher, cluster_by_similarity

# Steps before the random bits repeat; far more than two walks need to resynchronize.
RANDOM_BITS_PERIOD = 4096


@dataclass(frozen=True)
class EditEmbedding:
    """Fingerprints of `samples` bytes from each of `walks` walks, in bands of `band` bytes.

    Two texts are near duplicates if their Levenshtein distance in code points is at most
    `max_edits`, with at most one edit per `chars_per_edit` characters of the longer text.
    """

    walks: int = 4
    samples: int = 48
    band: int = 6
    max_edits: int = 32
    chars_per_edit: int = 50
    seed: int = 0

    def __post_init__(self):
        if self.samples % self.band:
            raise ValueError("the samples of a walk must fill whole bands")

    def fingerprints(self, *texts: Column | str) -> Column:
        """Return an array with one binary fingerprint per text column.

        A fingerprint depends only on the full text. Null and empty texts give all zeros; other
        fingerprints never contain a zero byte.
        """

        @F.arrow_udf("array<binary>")
        def embed(*columns: pa.Array) -> pa.Array:
            sketches = self.sketch(pa.chunked_array(columns))
            rows = zip(*np.split(sketches, len(columns)))
            return pa.array(
                [list(map(bytes, row)) for row in rows], pa.list_(pa.binary())
            )

        return embed(*texts)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of equal samples: one minus the normalized Hamming distance."""
        return self._equal_pieces(left, right, 1) / (self.walks * self.samples)

    def verified_edits(
        self, texts: tuple[Column, Column], fingerprints: tuple[Column, Column]
    ) -> Column:
        """Return the edit distance if the texts share a band and are near duplicates, else null."""
        distance = F.levenshtein(*texts, self.max_edits)
        max_distance = F.greatest(*map(F.length, texts)) / self.chars_per_edit
        verified_distance = F.get(
            F.filter(F.array(distance), lambda edits: edits.between(0, max_distance)), 0
        )
        return F.when(
            self._equal_pieces(*fingerprints, self.band) > 0, verified_distance
        )

    def sketch(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Compute one fingerprint per row, vectorizing each step across all walks and texts."""
        symbols, offsets = _encode_symbols(texts)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        pointers = np.repeat(offsets[longest_first], self.walks).reshape(-1, self.walks)
        walk_offsets = np.tile(np.arange(self.walks) * 256, (len(pointers), 1))
        sketches = np.zeros((len(pointers), self.walks, self.samples), np.uint8)
        random_bits = self._coins
        sample_schedule = self._draws
        for step in count():
            emitted = symbols.take(pointers)
            for walk, sample, substitution in sample_schedule.get(step, ()):
                walk_symbols = emitted[:, walk]
                np.copyto(
                    sketches[: len(walk_symbols), walk, sample],
                    substitution[walk_symbols],
                    where=walk_symbols > 0,
                )
            pointers += random_bits[step % RANDOM_BITS_PERIOD].take(
                walk_offsets + emitted
            )
            if step % 64 == 0:
                n_active = np.flatnonzero(emitted).max(initial=-1) // self.walks + 1
                if not n_active:
                    break
                pointers = pointers[:n_active]
                walk_offsets = walk_offsets[:n_active]
        return sketches.reshape(-1, self.walks * self.samples)[
            np.argsort(longest_first)
        ]

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded_texts = to_utf8_bytes(texts)
        digests = b"".join(
            blake2b(text, digest_size=8).digest() for text in encoded_texts
        )
        return np.array(list(map(len, encoded_texts))), np.frombuffer(
            digests, np.uint64
        )

    def signature_count(self, texts: int, size: int) -> float:
        return texts * self.walks * self.samples / self.band

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sketches = self.sketch(texts)
        positions = np.flatnonzero(sketches[:, 0])
        bands = self._bands(sketches[positions])
        return np.repeat(positions, bands.shape[1]), bands.ravel()

    def matcher(self, texts: pa.Array) -> Matcher:
        bands = self._bands(self.sketch(texts))
        code_points = list(map(_code_points, to_utf8_bytes(texts)))

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> bool:
            max_distance = min(
                self.max_edits, max(len(left), len(right)) // self.chars_per_edit
            )
            return within_edit_distance(left, right, max_distance)

        def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[(bands[candidates] == bands[query]).any(axis=1)]
            return candidates[
                [
                    is_near_duplicate(code_points[query], code_points[i])
                    for i in candidates
                ]
            ]

        return find_matches

    def loners(self, docs: DataFrame, size: int) -> DataFrame:
        return docs.select("doc_id").limit(0)

    @cached_property
    def _coins(self) -> np.ndarray:
        """Random advance bits per step, walk and symbol. The terminator, 0, never advances."""
        counters = np.arange(RANDOM_BITS_PERIOD * self.walks * 256 // 64) + (
            self.seed << 32
        )
        random_bits = np.unpackbits(
            splitmix64(counters).astype("<u8").view(np.uint8)
        ).reshape(RANDOM_BITS_PERIOD, -1)
        random_bits[:, ::256] = 0
        return random_bits

    @cached_property
    def _draws(self) -> dict[int, list[tuple[int, int, np.ndarray]]]:
        """The reservoir sampling schedule: which samples to replace at each step.

        Each sample is uniform over a walk of any length, and walks of similar length take most
        samples at the same steps. A substitution table per draw prevents samples from different
        steps from colliding just because some letters are frequent.
        """
        substitutions = (np.add.outer(np.arange(255), np.arange(256)) % 255 + 1).astype(
            np.uint8
        )
        schedule = defaultdict(list)
        for walk, sample in np.ndindex(self.walks, self.samples):
            step = 0
            while step < 2**33:
                digest = blake2b(
                    f"{self.seed} {walk} {sample} {step}".encode(), digest_size=8
                )
                random_value = int.from_bytes(digest.digest()) + 1
                schedule[step].append((walk, sample, substitutions[random_value % 255]))
                step = ((step + 1) << 64) // random_value
        return dict(schedule)

    def _bands(self, sketches: np.ndarray) -> np.ndarray:
        keys = np.arange(self.walks * self.samples // self.band)
        for offset in range(self.band):
            keys = splitmix64(keys) + sketches[:, offset :: self.band]
        return keys

    def _equal_pieces(self, left: Column, right: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.lit(self.walks * self.samples), F.lit(size))
        size = F.lit(size)
        return F.size(
            F.filter(
                starts, lambda pos: left.substr(pos, size) == right.substr(pos, size)
            )
        )


def fingerprint_documents(
    docs: DataFrame, embedding: EditEmbedding | None = None
) -> DataFrame:
    """Add or replace the `fingerprint` column with the hex-encoded fingerprint of `text`.

    Duplicate rows are preserved, there is no shuffle, and an empty input gives an empty result.
    """
    fingerprint = (embedding or EditEmbedding()).fingerprints("text")[0]
    return docs.withColumn("fingerprint", F.lower(F.hex(fingerprint)))


def cluster_by_edit_distance(
    docs: DataFrame, embedding: EditEmbedding | None = None
) -> DataFrame:
    """Cluster `docs` (`doc_id`, `text`), returning `doc_id` and `component_id` for each row.

    `component_id` is the smallest id in the document's connected component of near duplicates.
    There are no false positives, and a true pair is missed only if its texts share no band. Null
    and empty texts never match. Duplicate rows are preserved, rows with a null id are dropped, an
    empty input gives an empty result, and other columns are ignored.
    """
    return cluster_by_similarity(docs, embedding or EditEmbedding()).drop("size")


def within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Check if the edit distance is at most `max_distance`, using furthest-reaching diagonals."""
    target_diagonal = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(max_distance + 1):
        previous, furthest, remaining = furthest, {}, max_distance - edits
        first = max(-edits, target_diagonal - remaining, -len(left))
        last = min(edits, target_diagonal + remaining, len(right))
        for diagonal in range(first, last + 1):
            row = max(
                previous.get(diagonal + delta, -2) + (delta >= 0)
                for delta in (-1, 0, 1)
            )
            end = min(len(left), len(right) - diagonal)
            furthest[diagonal] = _extend_diagonal(
                left, right, diagonal, min(row, end), end
            )
        if furthest.get(target_diagonal) == len(left):
            return True
    return False


def _extend_diagonal(
    left: np.ndarray, right: np.ndarray, diagonal: int, row: int, end: int
) -> int:
    while row < end and left[row] == right[row + diagonal]:
        stop = min(end, row + 1024)
        mismatches = left[row:stop] != right[row + diagonal : stop + diagonal]
        row += int(mismatches.argmax()) or stop - row
    return row


def _code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), "<u4")


def _encode_symbols(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Map code points to 1-255 and return a buffer of zero-terminated texts with their offsets."""
    symbols, offsets = bytearray(), [0]
    for text in texts:
        code_points = _code_points(
            text.as_buffer().to_pybytes() if text.is_valid else b""
        )
        symbols += (code_points % 255 + 1).astype(np.uint8).tobytes() + b"\0"
        offsets.append(len(symbols))
    return np.frombuffer(symbols, np.uint8), np.array(offsets)
