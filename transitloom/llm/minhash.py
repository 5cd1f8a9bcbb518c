"""Shingling and tensored MinHash keys for locality-sensitive hashing (LSH).

Standard banding computes independent minhashes for each hash table. Tensoring (Andoni and Indyk,
2006; Christiani, "Fast locality-sensitive hashing frameworks", 2019) computes a few small
collections instead, and uses every pair of them as one table key. 24 collections of 3 minhashes
give 276 tables of 6, from 72 minhashes rather than 1,656.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, flatten, transform, xxhash64

from transitloom.llm.batches import Tokens, apply_text_kernel

_SHINGLE_BATCH_SIZE = 4096
_PARITY_WORDS = 8


@dataclass(frozen=True)
class TensoredMinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``percent`` / 100. ``miss_rate`` is the false negative rate: the probability that a pair
    exactly at the threshold shares no table key. It falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_collection: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100.")
        if min(self.shingle_words, self.hashes_per_collection, self.miss_rate) <= 0:
            raise ValueError(
                "Shingle length, collection size and miss rate must be positive."
            )

    @property
    def collections(self) -> int:
        """The minimum number of collections that keeps false negatives within ``miss_rate``.

        A matching pair is found if it collides in at least two collections.
        """
        collision_prob = (self.percent / 100) ** self.hashes_per_collection
        return next(
            n
            for n in count(2)
            if (1 - collision_prob) ** (n - 1) * (1 + (n - 1) * collision_prob)
            <= self.miss_rate
        )

    def is_link(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with ``overlap`` shingles in common meet the Jaccard threshold."""
        overlap = overlap.cast("long")
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingles(self) -> Column:
        """Return a struct of the 64-bit ``shingles`` of ``text`` and their ``parity`` bitmap."""

        def shingle_texts(texts: pa.Array) -> dict:
            shingle_sets = self._shingle_sets(texts)
            return {
                "shingles": shingle_sets,
                "parity": [_parity_bitmap(shingles) for shingles in shingle_sets],
            }

        return apply_text_kernel(
            shingle_texts, "shingles array<bigint>, parity array<bigint>"
        )

    def sketch(self) -> Column:
        """Return a struct of ``node`` (128-bit set digest), ``n_shingles`` and ``half_keys``."""
        shape = (self.collections, self.hashes_per_collection)
        multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=shape, dtype=np.uint32) | 1
        )

        def sketch_texts(texts: pa.Array) -> dict:
            shingle_sets = self._shingle_sets(texts)
            signatures = np.stack(
                [_minhashes(shingles, multipliers) for shingles in shingle_sets]
            )
            half_keys = np.arange(1, shape[0] + 1, dtype=np.uint64) << 32
            for hash_index in range(shape[1]):
                half_keys = _splitmix64(half_keys + signatures[:, :, hash_index])
            return {
                "node": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "half_keys": list(half_keys.view(np.int64)),
            }

        return apply_text_kernel(
            sketch_texts, "node binary, n_shingles bigint, half_keys array<bigint>"
        )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Tokens.words(texts)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )
        word_hashes = vocab_hashes[words.codes]
        # Extend each shingle with the following words, stopping at the document boundary. If a
        # text is shorter than one shingle, its first shingle therefore covers all its words.
        shingles = word_hashes.copy()
        for offset in range(1, self.shingle_words):
            extended = _splitmix64(shingles[:-offset]) + word_hashes[offset:]
            np.copyto(
                shingles[:-offset],
                extended,
                where=words.owners[:-offset] == words.owners[offset:],
            )
        return [
            _distinct(
                text_shingles[: max(1, len(text_shingles) - self.shingle_words + 1)]
            )
            for text_shingles in words.per_text(_splitmix64(shingles).view(np.int64))
        ]


def table_keys(half_keys: Column) -> Column:
    """Return one LSH table key for each pair of the sorted ``half_keys``."""

    def hash_with_preceding(half_key: Column, index: Column) -> Column:
        return transform(
            F.slice(half_keys, 1, index), lambda other: xxhash64(other, half_key)
        )

    return flatten(transform(half_keys, hash_with_preceding))


def symmetric_difference_lower_bound(parity: Column, other_parity: Column) -> Column:
    """Return the Hamming distance between two parity bitmaps.

    Each differing bit implies at least one shingle that is in only one of the two sets.
    """
    return sum(
        bit_count(parity[i].bitwiseXOR(other_parity[i])) for i in range(_PARITY_WORDS)
    )


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    n_bits = 64 * _PARITY_WORDS
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    signature = np.full(multipliers.shape, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        np.minimum(
            signature, (multipliers[:, :, None] * batch).min(axis=2), out=signature
        )
    return signature


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
