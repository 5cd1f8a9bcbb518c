"""Convert conversations into training examples, one per assistant turn.

An example is the conversation prefix ending in a reply, with the loss computed on that reply only.
Conversations are rendered in segments with a fixed number of turns, so no task has to hold an
unbounded conversation. An example is a single row unless its context spans several segments.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    floor,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from transitloom.functions.barriers import with_partitioning_barrier
from transitloom.llm.columns import text_or_empty
from transitloom.operators.common.ordering import number_rows
from transitloom.sources.scratch import materialize

_SEGMENT_KEY = ["conv_id", "segment"]
_END_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats a turn as ``opening``, role, ``separator``, text, ``closing``.

    Within roles and texts, these three delimiters and the ``reserved`` tokens are escaped with a
    backslash after their first character, and backslashes are doubled. This prevents message
    content from injecting a turn.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    # Control tokens used by common tokenizers and other chat formats.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters or more and no backslash."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens that must not appear inside a turn."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control tokens and backslashes in ``text``."""
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn, escaping its role and text."""
        opening, separator, closing = map(lit, self.controls[:3])
        return concat(opening, self.escape(role), separator, self.escape(text), closing)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""
        opening, separator, closing = map(re.escape, self.controls[:3])
        turn_pattern = lit(f"(?s){opening}(.*?){separator}(.*?){closing}")
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def build_prefix_examples(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    keep_unanswered: bool = False,
    train_on_closing: bool = False,
    segment_turns: int = 256,
) -> DataFrame:
    """Expand rows of ``(conv_id, turn, role, text)`` into one example per assistant turn.

    Returns ``conv_id``, ``n_turns`` (the example's turn count, which also identifies it),
    ``segment``, ``text``, ``loss_start``, ``loss_end`` and ``is_complete`` (whether it covers the
    whole conversation). The loss span uses zero-based, end-exclusive code point offsets and covers
    the reply, plus its closing token if ``train_on_closing`` is set. The span is empty in all but
    the last segment of an example.

    Turns after the last reply are dropped, unless ``keep_unanswered`` adds an example with an empty
    loss span for them. Null roles and texts become empty strings. Null turn numbers sort last, and
    ties are broken by role and text. Duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` and all other columns are dropped. Texts are never truncated. Empty input produces
    empty output.
    """
    template = template or ChatTemplate()
    rendered_df = materialize(_render_turns(turns_df, template, segment_turns))
    sorted_turns = sort_array(collect_list(struct("n_turns", "piece")))["piece"]
    segments_df = rendered_df.groupBy(_SEGMENT_KEY).agg(
        array_join(sorted_turns, "").alias("text")
    )
    turn_counts_df = rendered_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("all_turns")
    )

    is_complete = col("n_turns") == col("all_turns")
    targets_df = (
        rendered_df.drop("piece")
        .join(with_partitioning_barrier(turn_counts_df), "conv_id")
        .where(col("is_reply") | (is_complete & lit(keep_unanswered)))
        .withColumnRenamed("segment", "last_segment")
        .withColumn("segment", explode(sequence(lit(0), "last_segment")))
    )
    is_last_segment = col("segment") == col("last_segment")
    has_loss = is_last_segment & col("is_reply")
    reply_end = col("end") - len(template.closing)
    loss_end = col("end") if train_on_closing else reply_end
    return targets_df.join(with_partitioning_barrier(segments_df), _SEGMENT_KEY).select(
        "conv_id",
        "n_turns",
        "segment",
        when(is_last_segment, left("text", "end")).otherwise(col("text")).alias("text"),
        when(has_loss, reply_end - col("text_chars")).otherwise(0).alias("loss_start"),
        when(has_loss, loss_end).otherwise(0).alias("loss_end"),
        is_complete.alias("is_complete"),
    )


def audit_examples(df: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Reconstruct each conversation from its examples to check for lost or duplicated content.

    The examples must be built with ``keep_unanswered``. ``n_turns`` and ``turns_sha256`` (over
    role, newline, text, newline per turn) come from parsing the complete example. ``loss_chars``
    and ``loss_sha256`` describe the unescaped text of all loss spans in order, and
    ``formatted_chars`` is the total length of all ``n_examples``. Hashing is sequential, so unlike
    the expansion, this check collects one copy of each conversation into a single row.
    """
    template = template or ChatTemplate()
    loss_start = col("loss_start")
    newline = lit("\n")
    loss_span = substring("text", loss_start + 1, col("loss_end") - loss_start)
    turns = transform(
        template.parse(col("text")),
        lambda turn: concat(turn["role"], newline, turn["text"], newline),
    )
    part = struct(
        "n_turns",
        "segment",
        template.unescape(loss_span).alias("loss"),
        when(col("is_complete"), turns).otherwise(array()).alias("turns"),
    )
    conversations_df = (
        df.select(
            "conv_id", "segment", length("text").alias("chars"), part.alias("part")
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("part")).alias("parts"),
            F.sum("chars").alias("formatted_chars"),
            count_if(col("segment") == 0).alias("n_examples"),
        )
    )
    all_turns = flatten("parts.turns")
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        size(all_turns).cast("long").alias("n_turns"),
        sha2(array_join(all_turns, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _render_turns(
    turns_df: DataFrame, template: ChatTemplate, segment_turns: int
) -> DataFrame:
    """Render each turn as ``piece``, with its turn number and ``end`` offset in its segment."""
    clean_df = turns_df.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_END_TURN_SENTINEL)).alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    block = floor(col("turn") / segment_turns)
    rendered_df = number_rows(
        clean_df, ["conv_id"], block, ["turn", "role", "text"], "n_turns"
    ).select(
        "conv_id",
        "n_turns",
        floor((col("n_turns") - 1) / segment_turns).cast("int").alias("segment"),
        (col("role") == "assistant").alias("is_reply"),
        template.render(col("role"), col("text")).alias("piece"),
        length(template.escape(col("text"))).alias("text_chars"),
    )
    segment_window = Window.partitionBy(_SEGMENT_KEY).orderBy("n_turns")
    return rendered_df.withColumn(
        "end", F.sum(length("piece")).over(segment_window).cast("int")
    )
