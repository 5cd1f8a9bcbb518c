"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

This is an exact set-similarity self-join (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008) using only DataFrame functions:

1. Words are counted over the whole corpus, and the words of each line are ordered rarest first.
   Two similar lines must then share a word in a short prefix of that order.
2. Lines with identical word sets are deduplicated to the earliest, so a very common line is joined
   only once.
3. Prefix words are joined under the length and positional filters and a parity bitmap (Sandes
   et al., "Bitmap filter", 2017). None of the three produces false negatives.
4. The remaining candidate pairs are verified on their words.

One earlier match is enough to remove a line, so its other matches are never enumerated: earlier
lines are searched in layers of increasing size, and a matched line is excluded from later layers.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    contains,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    log,
    log2,
    min_by,
    nullif,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from transitloom.functions.barriers import (
    with_pushdown_barrier,
    with_partitioning_barrier,
)
from transitloom.llm.columns import (
    deterministic_uniform,
    let,
    text_or_empty,
    split_on_whitespace,
)
from transitloom.llm.documents import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    Annotated,
    select_with_document_key,
)
from transitloom.session import repartition_by_row_count
from transitloom.sources.scratch import materialize, materialize_job

_POSITION_KEY = ["sort_id", "line_no"]
_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
# The parity distinguishes lines from different texts that share an id.
_CANDIDATE_KEY = [*_POSITION_KEY, "parity"]
_WORD_SET_KEY = ["set_hash", "parity"]
_WIDE_BITMAP_THRESHOLD = 90
_COUNTER_BITS = 16
_ID_FILTER_BITS = 22
_TOKEN_BITS = 32
_BAND_BITS = 5
_LAYER_GROWTH = 32
_MAX_LINES = 1 << 31


def remove_repeated_lines(
    docs: DataFrame, percent: int = 80, min_words: int = 1
) -> DataFrame:
    """Remove from ``text`` each line whose word set is similar to that of any earlier line.

    Sets match if their Jaccard similarity is at least ``percent`` / 100. Lines are ordered by
    ``doc_id``, nulls last, and then by position; an earlier line counts even if it is removed too.
    Blank lines and lines with fewer than ``min_words`` distinct words are kept and never match.

    Adds ``n_lines`` (before removal), ``n_removed`` and ``removed``, which lists each removed
    line's zero-based ``line_no``, and the ``like_doc_id`` and ``like_line_no`` of an earlier match.

    A null text stays null and has no lines. Lines with the same id and position are tied and do
    not remove each other, so duplicate rows get identical results. Lines are not truncated for
    comparison. Empty input produces an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100.")
    join = _SimilarityJoin(percent)
    min_set_size = max(min_words, 1)

    def find_removals() -> DataFrame:
        with _cached_word_sets(docs) as word_sets:
            lines = materialize(
                join.prefixes(word_sets.where(F.size("hashes") >= min_set_size))
            )
        exact_duplicates = materialize(_find_exact_duplicates(lines))
        unique_lines = lines.join(
            exact_duplicates.hint("shuffle_hash"), _LINE_KEY, "left_anti"
        )
        sized_join = replace(join, word_count=lines.agg(F.sum("size")).first()[0] or 0)
        candidates = materialize(
            sized_join.suspects(unique_lines.drop("text_hash", "set_hash"))
        )
        near_duplicates = join.later_matches(
            candidates, materialize(_lookup_line_words(docs, candidates))
        )
        removal = struct(
            "line_no",
            nullif("like.sort_id", lit(NULL_ID_SENTINEL)).alias("like_doc_id"),
            col("like.line_no").alias("like_line_no"),
        )
        duplicates = exact_duplicates.unionByName(near_duplicates).repartition(
            *DOCUMENT_KEY
        )
        per_line = duplicates.groupBy(_LINE_KEY).agg(
            _min_position(col("like")).alias("like")
        )
        return per_line.groupBy(DOCUMENT_KEY).agg(
            sort_array(collect_list(removal)).alias("removed")
        )

    removals = materialize_job(docs.sparkSession, find_removals)
    annotated = Annotated.by_table(docs, removals.hint("shuffle_hash"))
    removed = coalesce(annotated["removed"], array())
    with_lines = Annotated.by_expression(
        annotated.rows, struct(split("text", "\n").alias("lines"))
    )
    deduplicated_text = _drop_lines(with_lines["lines"], removed["line_no"])
    return with_lines.with_columns(
        text=when(F.size(removed) > 0, deduplicated_text).otherwise(col("text")),
        n_lines=coalesce(array_size(with_lines["lines"]), lit(0)),
        n_removed=F.size(removed),
        removed=removed,
    ).drop(annotated.result, *annotated.key)


@dataclass(frozen=True)
class _SimilarityJoin:
    """The threshold-dependent steps of the join. In each pair, ``x`` is the probe line.

    ``word_count``, the sum of all line sizes, determines the number of token partitions.
    """

    percent: int
    word_count: int = 0

    def prefixes(self, word_sets: DataFrame) -> DataFrame:
        """Return each line's summary and rarest-first prefix, which any similar line overlaps."""
        # A scalar subquery sends the table to each task once, without inlining it in the plan.
        word_sets = word_sets.withColumn(
            "rarity", _build_frequency_masks(word_sets).scalar()
        )
        frequency_masks = col("rarity")
        size = col("size")
        sort_keys = transform(
            "hashes", lambda word: _frequency_sort_key(word, frequency_masks)
        )
        lines = _summarize_word_sets(word_sets.withColumn("hashes", sort_keys))
        prefix_length = size - self._least_overlap(size) + 1
        return lines.withColumn("prefix", F.slice("hashes", 1, prefix_length)).drop(
            "hashes"
        )

    def suspects(self, lines: DataFrame) -> DataFrame:
        """Return the candidate prefix tokens on which a line passes all filters with another line.

        The shorter line of a pair matches within roughly the first half of its prefix, so only
        those tokens are indexed. One semi join finds the tokens that match the index, and a second
        finds the index entries matched by unindexed tokens. Both stop at the first match.
        """
        size, token = col("size"), col("token")
        band = token.bitwiseAND((1 << _BAND_BITS) - 1).cast("int")
        in_own_band = size < _power_of_two(band + 1)
        is_indexed = in_own_band & self._is_enough(size - col("position"), size + size)
        is_other_line = (col("x.sort_id") != col("y.sort_id")) | (
            col("x.line_no") != col("y.line_no")
        )
        token_count = self.word_count * (101 - self.percent) // 100

        def partition_by_token(df: DataFrame) -> DataFrame:
            return with_pushdown_barrier(
                repartition_by_row_count(df, "token", token_count)
            )

        def semi_join(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
            build_df = build_df.hint("shuffle_hash").alias("y")
            return probe_df.alias("x").join(
                build_df, self._filters() & is_other_line, "left_semi"
            )

        tokens = self._tokens(lines)
        index = partition_by_token(tokens.where(is_indexed))
        unindexed = partition_by_token(tokens.where(~is_indexed))
        # Sorting makes each token's entries contiguous in memory, so they are much faster to read.
        hits = semi_join(
            with_pushdown_barrier(index.union(unindexed)),
            with_pushdown_barrier(index.sortWithinPartitions("token")),
        )
        hits = with_pushdown_barrier(hits.repartition(*_CANDIDATE_KEY))
        candidates = hits.union(
            semi_join(index, partition_by_token(hits.where(~is_indexed)))
        )
        candidates = (
            candidates.withColumn("token", token - band)
            .repartition(*_CANDIDATE_KEY)
            .distinct()
        )
        line_window = Window.partitionBy(_CANDIDATE_KEY).orderBy("position")
        return candidates.withColumn("previous", lag("token").over(line_window))

    def later_matches(self, candidates: DataFrame, words: DataFrame) -> DataFrame:
        """Return the lines similar to an earlier line, with a match's position in ``like``."""
        max_frequency = (
            candidates.groupBy("token").count().agg(F.max("count")).first()[0] or 1
        )
        top_layer = max(0, math.ceil(math.log(max_frequency, _LAYER_GROWTH)) - 1)
        depth = floor(
            -log(
                float(_LAYER_GROWTH), 1 - deterministic_uniform("layer", *_POSITION_KEY)
            )
        )
        # A pair that also shares the previous token has already been joined on that token.
        is_new_pair = ~coalesce(col("x.previous") == col("y.previous"), lit(False))
        is_candidate = (
            self._filters()
            & is_new_pair
            & (_position_struct("y") < _position_struct("x"))
        )

        matched, unmatched = None, candidates
        for layer in range(top_layer, -1, -1):
            layer_candidates = candidates.where(least(depth, lit(top_layer)) == layer)
            pairs = unmatched.alias("x").join(layer_candidates.alias("y"), is_candidate)
            probe_key = [f"x.{name}" for name in _CANDIDATE_KEY]
            pairs = pairs.select(
                *probe_key, _position_struct("y").alias("like")
            ).distinct()
            verified = materialize(self._verified(pairs, words))
            matched = verified if matched is None else matched.unionByName(verified)
            unmatched = candidates.join(matched, _CANDIDATE_KEY, "left_anti")
        return matched.select(*_LINE_KEY, "like")

    def _tokens(self, lines: DataFrame) -> DataFrame:
        """Explode each prefix word with its ``position``, once per size band that it can match.

        A ``token`` encodes the band of the shorter line, so lines of very different sizes are never
        compared. Hash collisions in its other bits only add candidates for the filters.
        """
        size = col("size")
        band = col("band")
        min_size = self._least_overlap(col("size"))
        bands = sequence(*(length(F.bin(bound)) - 1 for bound in (min_size, size)))
        token = col("word").bitwiseAND((1 << _TOKEN_BITS) - (1 << _BAND_BITS)) + band
        # Non-nullable columns are compared without a null check.
        return (
            lines.fillna(0, [*_CANDIDATE_KEY, "size"])
            .withColumn("band", explode(bands))
            .withColumn("sizes", size + greatest(min_size, _power_of_two(band)))
            .select("*", posexplode("prefix").alias("position", "word"))
            .where(self._is_enough(size - col("position"), col("sizes")))
            .withColumn("token", coalesce(token, lit(0)))
            .drop("prefix", "band", "sizes", "word")
        )

    def _verified(self, pairs: DataFrame, words: DataFrame) -> DataFrame:
        earlier_lines = words.select(struct(*_POSITION_KEY), "words", "size")
        overlap = F.size(array_intersect(split("words", " "), split("like_words", " ")))
        return (
            pairs.join(earlier_lines.toDF("like", "like_words", "like_size"), "like")
            .join(words, _CANDIDATE_KEY)
            .where(self._is_enough(overlap, col("size") + col("like_size")))
            .select(*_LINE_KEY, "parity", "like")
        )

    def _filters(self) -> Column:
        """Check whether two prefix tokens can be the first common token of two similar lines."""
        total_size = col("x.size") + col("y.size")
        min_size = least("x.size", "y.size")
        remaining = least(
            *(col(f"{side}.size") - col(f"{side}.position") for side in "xy")
        )
        # Each bit in which the bitmaps differ implies a word that only one of the lines has.
        parity_diff = col("x.parity").bitwiseXOR(col("y.parity"))
        half_diff = coalesce(
            col("x.half_parity").bitwiseXOR(col("y.half_parity")), lit(0)
        )
        hamming_distance = bit_count(half_diff) + bit_count(
            parity_diff.bitwiseXOR(half_diff)
        )
        scaled_max_distance = col("x.size").cast("long") * (100 - self.percent)
        return (
            (col("x.token") == col("y.token"))
            # Implied by the other conditions, but cheapest to check and rejects nearly all pairs.
            & (bit_count(parity_diff) * self.percent <= scaled_max_distance)
            & self._is_enough(shiftright(total_size - hamming_distance, 1), total_size)
            & self._is_enough(min_size, total_size)
            & self._is_enough(remaining, total_size)
        )

    def _least_overlap(self, size: Column) -> Column:
        return ceil(size.cast("long") * self.percent / 100).cast("int")

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and total size."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= total_size.cast("long") * self.percent
        )


@contextmanager
def _cached_word_sets(docs: DataFrame) -> Iterator[DataFrame]:
    """Yield the distinct word ``hashes`` of every line, cached on disk for reuse.

    Partitions lost with an executor are recomputed from the texts.
    """
    hashes = transform(_tokenize_line(col("line")), lambda word: xxhash64(word))
    word_sets = (
        select_with_document_key(docs, "text")
        .select(
            *DOCUMENT_KEY,
            posexplode(split(text_or_empty(), "\n")).alias("line_no", "line"),
        )
        .select(
            *_LINE_KEY, array_except(hashes, array(xxhash64(lit("")))).alias("hashes")
        )
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        yield _deduplicate_document_rows(word_sets, docs)
    finally:
        word_sets.unpersist(blocking=True)


def _tokenize_line(line: Column) -> Column:
    """Split a line into words. The result may contain empty strings."""
    # Four byte searches are much faster than one regex.
    searches = (
        contains(line.cast("binary"), lit(bytes([byte]))) for byte in b"\t\x0b\x0c\r"
    )
    return when(reduce(or_, searches), split_on_whitespace(line)).otherwise(
        split(line, " ")
    )


def _deduplicate_document_rows(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep one copy of each document's lines, shuffling only the rare duplicated documents."""
    if (
        select_with_document_key(docs)
        .groupBy("sort_id")
        .count()
        .where(col("count") > 1)
        .isEmpty()
    ):
        return lines
    row_counts = lines.where(col("line_no") == 0).groupBy(DOCUMENT_KEY).count()
    duplicate_keys = materialize(row_counts.where(col("count") > 1))
    deduplicated = lines.join(duplicate_keys, DOCUMENT_KEY, "left_semi").dropDuplicates(
        _LINE_KEY
    )
    return lines.join(duplicate_keys, DOCUMENT_KEY, "left_anti").unionByName(
        deduplicated
    )


def _summarize_word_sets(word_sets: DataFrame) -> DataFrame:
    """Sort each word set's ``hashes`` and add its size, fingerprint and bitmaps.

    Each word flips one of the 64 bits of ``parity``. Long lines saturate it, so ``half_parity``,
    the same bitmap over half of the vocabulary, doubles its width for them. All are computed within
    the row, so no shuffle is needed to combine them with the line's prefix.
    """
    hashes, size = col("hashes"), F.size("hashes")
    return word_sets.select(*_LINE_KEY, sort_array(hashes).alias("hashes")).select(
        "*",
        size.alias("size"),
        xxhash64(hashes).alias("set_hash"),
        _parity_bitmap(hashes).alias("parity"),
        when(size >= _WIDE_BITMAP_THRESHOLD, _parity_bitmap(hashes, one_in=2)).alias(
            "half_parity"
        ),
    )


def _position_struct(side: str) -> Column:
    return struct(*(col(f"{side}.{name}") for name in _POSITION_KEY))


def _counter_index(word_hash: Column) -> Column:
    return shiftrightunsigned(word_hash, 64 - _COUNTER_BITS)


def _build_frequency_masks(word_sets: DataFrame) -> DataFrame:
    """Build an array of XOR masks that replace each hashed counter's bits with its log frequency.

    The frequency is the number of lines that contain the counter's words. The array size is
    independent of the vocabulary, and small enough that counting and lookups stay in the CPU
    cache. Counter collisions overestimate word frequencies, which can add candidates but never
    loses a match: the join is exact for any fixed word order.
    """
    # Add one to every counter so that the array has no gaps.
    padding = array(shiftleft("id", 64 - _COUNTER_BITS))
    padding_df = word_sets.sparkSession.range(
        1 << _COUNTER_BITS, numPartitions=1
    ).select(padding)
    # Explode after the union so that words are counted without being copied into rows first.
    words = (
        word_sets.select("hashes")
        .union(padding_df)
        .select(explode("hashes").alias("word"))
    )
    counts = words.groupBy(_counter_index(col("word")).alias("counter")).count()
    log_frequency = floor(16 * log2("count"))
    mask = shiftleft(
        log_frequency.bitwiseXOR(col("counter")), 64 - _COUNTER_BITS
    ).alias("mask")
    sorted_masks = sort_array(collect_list(struct("counter", mask)))
    return materialize(counts.agg(sorted_masks["mask"].alias("masks")))


def _frequency_sort_key(word_hash: Column, frequency_masks: Column) -> Column:
    """Return a rarest-first sort key: the word's log frequency, then the rest of its hash."""
    # Non-nullable keys are sorted as primitives, without boxing.
    return coalesce(
        frequency_masks[_counter_index(word_hash)].bitwiseXOR(word_hash), lit(0)
    )


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), exponent)


def _parity_bitmap(hashes: Column, one_in: int = 1) -> Column:
    """XOR one bit per word into a bitmap, using a 1 / ``one_in`` fraction of the vocabulary."""
    mask_exprs = [f"shiftleft(1L, {i})" if i < 64 else "0L" for i in range(64 * one_in)]
    masks = expr(f"array({', '.join(mask_exprs)})")
    max_index = len(mask_exprs) - 1
    return aggregate(
        hashes,
        lit(0).cast("long"),
        lambda acc, x: acc.bitwiseXOR(masks[x.bitwiseAND(max_index)]),
    )


def _min_position(position: Column) -> Column:
    """Return the minimum ``position`` in a group."""
    # A numeric min uses hash aggregation, whereas a struct min requires a sort.
    sort_id, line_no = (position[name] for name in _POSITION_KEY)
    sort_key = sort_id.cast("decimal(20,0)") * _MAX_LINES + line_no
    return struct(
        F.min(sort_id).alias("sort_id"), min_by(line_no, sort_key).alias("line_no")
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the lines whose exact word set occurs earlier, with its first position in ``like``."""
    position = struct(*_POSITION_KEY)
    duplicate_sets = (
        lines.groupBy(_WORD_SET_KEY)
        .agg(_min_position(position).alias("like"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    duplicates = lines.join(
        with_partitioning_barrier(duplicate_sets).hint("shuffle_hash"), _WORD_SET_KEY
    )
    return duplicates.where(col("like") < position).select(*_LINE_KEY, "like")


def _might_contain_id(ids: DataFrame) -> Column:
    """Check whether ``sort_id`` might be in ``ids``, with no false negatives.

    The bitmap has a fixed size, so the false positive rate grows with the number of ids. It
    filters out most rows before the shuffle of the join that follows.
    """
    slot = xxhash64("sort_id").bitwiseAND((1 << _ID_FILTER_BITS) - 1).cast("int")
    block = shiftright(slot, 6)
    bit = _power_of_two(slot % 64)
    blocks = ids.sparkSession.range(1 << (_ID_FILTER_BITS - 6), numPartitions=1)
    block_bits = blocks.withColumn("bits", lit(0)).union(ids.select(block, bit))
    block_bits = block_bits.groupBy("id").agg(bit_or("bits").alias("bits"))
    sorted_blocks = sort_array(collect_list(struct("id", "bits")))
    bitmap = materialize(block_bits.agg(sorted_blocks["bits"].alias("bits"))).scalar()
    return get(bitmap, block).bitwiseAND(bit) != 0


def _lookup_line_words(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``size``, ``parity`` and distinct ``words`` of the lines at ``positions``.

    The words are joined by spaces, as one string is much cheaper to store and shuffle than many.
    """
    requested_lines = materialize(
        positions.groupBy("sort_id").agg(collect_set("line_no").alias("wanted"))
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda i: struct(i.alias("line_no"), get(lines, i).alias("line"))
        )

    words = array_except(_tokenize_line(col("line")), array(lit("")))
    return (
        select_with_document_key(docs, "text")
        .where(_might_contain_id(requested_lines))
        .join(requested_lines.hint("shuffle_hash"), "sort_id")
        .select(*DOCUMENT_KEY, inline(let(split(text_or_empty(), "\n"), select_lines)))
        .where(col("line").isNotNull())
        .select(*_LINE_KEY, words.alias("words"))
        .select(
            *_LINE_KEY,
            F.size("words").alias("size"),
            _parity_bitmap(transform("words", lambda word: xxhash64(word))).alias(
                "parity"
            ),
            array_join("words", " ").alias("words"),
        )
    )


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    keep_indices = array_except(sequence(lit(0), array_size(lines) - 1), line_numbers)
    return array_join(transform(keep_indices, lambda i: get(lines, i)), "\n")
