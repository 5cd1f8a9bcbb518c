"""Helpers for processing Arrow text batches on executors in chunks of a few megabytes."""

import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from transitloom.llm.columns import text_or_empty

PIECE_BYTES = 2 << 20
LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

Kernel = Callable[[pa.Array], Mapping[str, Sequence]]


@dataclass(frozen=True)
class Tokens:
    """Flattened, dictionary-encoded tokens (words or lines) for a batch of texts.

    ``codes`` holds indices into ``vocabulary``, ``owners`` the index of each token's source text,
    and ``counts`` the number of tokens per text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array, byte_map: bytes = LOWER_CASE) -> "Tokens":
        """Translate each byte using ``byte_map``, then split on ASCII whitespace."""
        data, offsets = utf8_bytes(texts)
        translated = pa.py_buffer(data.tobytes().translate(byte_map))
        normalized = pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), translated
        )
        return cls._of_lists(pc.ascii_split_whitespace(normalized))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Tokens":
        """Split the texts into non-empty lines."""
        return cls._of_lists(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of_lists(cls, token_lists: pa.Array) -> "Tokens":
        tokens = token_lists.flatten().cast(pa.large_binary())
        is_non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        text_indices = (
            token_lists.value_parent_indices().filter(is_non_empty).to_numpy()
        )
        counts = np.bincount(text_indices, minlength=len(token_lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-token values into one array per text."""
        return np.split(values, np.cumsum(self.counts)[:-1])

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-token values for each text, returning 0 for a text with no tokens."""
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and their boundary offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode non-null ``texts``, replacing invalid UTF-8 bytes."""
    return (
        text.as_py().decode(errors="replace") for text in texts.cast(pa.large_binary())
    )


def apply_text_kernel(kernel: Kernel, fields: str) -> Column:
    """Apply ``kernel`` to the ``text`` column, returning a struct with the DDL schema ``fields``.

    The kernel receives whole texts in chunks of about ``PIECE_BYTES``, with nulls as empty strings,
    and returns the values of each field. No other column is serialized to Python.
    """
    spark_type = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(spark_type))

    def to_struct_array(values: Mapping[str, Sequence]) -> pa.Array:
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_struct_array(kernel(chunk)) for chunk in _split_into_chunks(texts)]
        )

    return arrow_udf(apply_kernel, spark_type)(text_or_empty())


def _split_into_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // PIECE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))
