"""Detect benchmark contamination in training documents with suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Every benchmark suffix is binary-searched in every shard, which finds all exact matches
with their full length and position. The corpus is never shuffled, and each index is discarded once
its shard has been searched.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from transitloom.llm.batches import LOWER_CASE, Tokens, apply_text_kernel
from transitloom.llm.columns import text_or_empty
from transitloom.llm.documents import DOCUMENT_KEY, Annotated, select_with_document_key
from transitloom.llm.suffix_array import SEPARATOR, SuffixArray
from transitloom.sources.scratch import materialize

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_BYTE_MAP = bytes(byte if byte in _WORD_BYTES else ord(" ") for byte in LOWER_CASE)
_SUFFIX_BATCH_SIZE = 250_000
_RESULT_SCHEMA = (
    "n_words bigint, hit_words array<int>, "
    "matches array<struct<item_id: string, length: int, word: int, item_word: int>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Annotate each document with its matches in the ``(item_id, text)`` rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    match is ``window`` or more consecutive words of an item, or all of a shorter item. Adds:

    * ``n_words``, and ``hit_words``, the zero-based positions of all words inside a match;
    * ``matches``: for each matched item, its ``item_id`` as a string, the ``length`` of its longest
      match, and that match's start offset in the document (``word``) and the item (``item_word``);
    * ``contaminated``: whether there is a match.

    The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item, and the documents
    are scanned once per block. Null texts are treated as empty on both sides, and an item with a
    null id still matches. Ties on length go to the first match. Duplicate items count once, and
    duplicate documents get identical results. Texts are not truncated. An empty benchmark matches
    nothing, and empty ``docs`` produces an empty result.
    """
    annotated = _annotate(docs, benchmark, window, block_bytes)
    return annotated.with_columns(
        "n_words",
        "hit_words",
        matches=sort_array(annotated["matches"]),
        contaminated=size(annotated["matches"]) > 0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving the input schema."""
    annotated = _annotate(docs, benchmark, window, block_bytes)
    return annotated.where(size(annotated["matches"]) == 0)


def _annotate(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> Annotated:
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    searches = [
        _search_block(block, window)
        for block in _split_into_blocks(items.distinct(), block_bytes)
    ]
    if len(searches) == 1:
        return Annotated.by_expression(docs, searches[0])

    def merge_arrays(field: str) -> Column:
        return array_distinct(flatten(collect_set(f"found.{field}")))

    block_results = (
        materialize(select_with_document_key(docs, search.alias("found")))
        for search in searches
    )
    merged = reduce(DataFrame.union, block_results).groupBy(DOCUMENT_KEY)
    merged = merged.agg(
        F.max("found.n_words").alias("n_words"),
        sort_array(merge_arrays("hit_words")).alias("hit_words"),
        merge_arrays("matches").alias("matches"),
    )
    return Annotated.by_table(docs, merged)


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into blocks verified to fit in ``block_bytes`` plus one item."""
    item_bytes = octet_length("text") + octet_length(text_or_empty("item_id"))
    total_bytes, max_item_bytes = items.agg(
        F.sum(item_bytes), F.max(item_bytes)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    while num_blocks > 1:
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(F.sum(item_bytes).alias("bytes"))
        if block_sizes.where(col("bytes") > block_bytes + max_item_bytes).isEmpty():
            return [items.where(block_id == i) for i in range(num_blocks)]
        num_blocks = math.ceil(num_blocks * 1.25)
    return [items]


class _Sequence(NamedTuple):
    """Texts as token ids, each followed by ``SEPARATOR``; text ``k`` begins at ``starts[k]``."""

    words: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, token_ids: np.ndarray) -> "_Sequence":
        words = np.full(len(token_ids) + len(tokens.counts), SEPARATOR, np.int32)
        words[np.arange(len(token_ids)) + tokens.owners] = token_ids
        return cls(words, np.cumsum(tokens.counts + 1) - tokens.counts - 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return text_indices, positions - self.starts[text_indices]


def _search_block(block: DataFrame, window: int) -> Column:
    """Match ``text`` against one benchmark block, returning a ``_RESULT_SCHEMA`` struct column."""
    table = block.toArrow()
    tokens = Tokens.words(table["text"].combine_chunks(), _BYTE_MAP)
    min_lengths = np.minimum(tokens.counts, window)
    sequence = _Sequence.of(tokens, tokens.codes)
    suffixes = np.flatnonzero(sequence.words != SEPARATOR)
    item_idx, offsets = sequence.locate(suffixes)
    suffixes = suffixes[offsets + min_lengths[item_idx] <= tokens.counts[item_idx]]
    broadcast_block = block.sparkSession.sparkContext.broadcast(
        (
            table["item_id"].to_pylist(),
            tokens.vocabulary,
            tuple(sequence),
            min_lengths,
            suffixes,
        )
    )

    def search_shard(texts: pa.Array) -> dict:
        item_ids, vocabulary, items, min_lengths, suffixes = broadcast_block.value
        doc_tokens = Tokens.words(texts, _BYTE_MAP)
        # Words outside the benchmark vocabulary can never match, so treat them as separators.
        token_ids = (
            pc.index_in(doc_tokens.vocabulary, vocabulary)
            .fill_null(SEPARATOR)
            .to_numpy()
        )
        shard = _Sequence.of(doc_tokens, token_ids[doc_tokens.codes])
        is_hit, longest = _match_shard(shard, _Sequence(*items), min_lengths, suffixes)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), span in longest.items():
            matches[text_idx].append((item_ids[item_idx], *span))
        hit_words = [
            np.flatnonzero(hits).tolist() for hits in np.split(is_hit, shard.starts[1:])
        ]
        return {
            "n_words": doc_tokens.counts,
            "hit_words": hit_words,
            "matches": matches,
        }

    return apply_text_kernel(search_shard, _RESULT_SCHEMA)


def _match_shard(
    shard: _Sequence, items: _Sequence, min_lengths: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Return a mask of matched positions and the longest match per ``(text, item)`` pair.

    Each match is a ``(length, word, item_word)`` tuple.
    """
    ends = np.zeros(len(shard.words), np.int64)
    longest = {}
    for length, starts, item_starts in _find_match_positions(
        shard, items, min_lengths, suffixes
    ):
        ends[starts] = np.maximum(ends[starts], starts + length)
        sort_order = np.argsort(starts, kind="stable")
        text_idx, offsets = shard.locate(starts[sort_order])
        item_idx, item_offsets = items.locate(item_starts[sort_order])
        for i in np.unique(text_idx * len(min_lengths) + item_idx, return_index=True)[
            1
        ]:
            pair = (text_idx[i], item_idx[i])
            span = (length, int(offsets[i]), int(item_offsets[i]))
            longest[pair] = min(
                longest.get(pair, span), span, key=lambda s: (-s[0], s[1:])
            )
    return np.maximum.accumulate(ends) > np.arange(len(ends)), longest


def _find_match_positions(
    shard: _Sequence, items: _Sequence, min_lengths: np.ndarray, suffixes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, shard starts, benchmark starts)`` for matches that reach ``min_lengths``."""
    index = SuffixArray(shard.words)
    for offset in range(0, len(suffixes), _SUFFIX_BATCH_SIZE):
        for matches in index.search(
            items.words, suffixes[offset : offset + _SUFFIX_BATCH_SIZE]
        ):
            item_idx, _ = items.locate(matches.starts)
            valid = np.flatnonzero(matches.length >= min_lengths[item_idx])
            # Deduplicate by range and item: a repetitive item matches the same range many times.
            valid = valid[
                np.unique(
                    matches.low[valid] * len(min_lengths) + item_idx[valid],
                    return_index=True,
                )[1]
            ]
            low = matches.low[valid]
            high = matches.high[valid]
            item_starts = np.repeat(matches.starts[valid], high - low)
            yield matches.length, index.positions(low, high), item_starts
