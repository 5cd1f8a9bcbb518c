"""Line-level cleaning: remove non-prose lines, then reject documents that lose too much text.

Runs as a single projection of built-in DataFrame functions, with no shuffle or Python UDFs.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from transitloom.llm.columns import let, text_or_empty, word_count, split_on_whitespace
from transitloom.llm.documents import Annotated

RULES = ("boilerplate", "navigation", "punctuation")
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 5
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_REPEATED_PUNCTUATION = r"[!?#*$%&~^=+@]{2,}+"
_MENU_SEPARATOR = r"[|»›>•·](?<!\S.)(?!\S)"


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for line cleaning. Phrase matching is case-insensitive."""

    # A line of at most ``max_notice_chars`` that contains one of these phrases is boilerplate.
    boilerplate: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "spdx-license-identifier",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )
    max_notice_chars: int = 200
    # A line consisting only of one of these phrases is a navigation link or button.
    navigation: tuple[str, ...] = (
        "back to top",
        "home",
        "log in",
        "next",
        "previous",
        "read more",
        "share this",
        "sign in",
        "sign up",
        "skip to content",
    )
    max_menu_entry_words: int = 3
    min_words: int = 10
    max_repeated_percent: int = 20
    max_lost_percent: int = 50

    def broken_rule(self, line: Column) -> Column:
        """Return the first of ``RULES`` that ``line`` violates, or null if it is valid or blank."""
        predicates = (
            self._is_boilerplate,
            self._is_navigation,
            self._is_badly_punctuated,
        )
        violated_rule = when(~line.rlike(r"\S"), lit(None))
        for rule, predicate in zip(RULES, predicates, strict=True):
            violated_rule = violated_rule.when(predicate(line), rule)
        return violated_rule

    def _is_boilerplate(self, line: Column) -> Column:
        is_short = length(line) <= self.max_notice_chars
        return is_short & line.rlike(f"(?iu){_alternation_pattern(self.boilerplate)}")

    def _is_navigation(self, line: Column) -> Column:
        def is_menu(n_separators: Column) -> Column:
            n_entry_words = word_count(line) - n_separators
            return (n_separators >= 2) & (
                n_entry_words <= self.max_menu_entry_words * (n_separators + 1)
            )

        is_link = line.rlike(
            rf"(?iu)\A\P{{L}}*+{_alternation_pattern(self.navigation)}\P{{L}}*+\z"
        )
        return is_link | let(regexp_count(line, lit(_MENU_SEPARATOR)), is_menu)

    def _is_badly_punctuated(self, line: Column) -> Column:
        """Check whether the line lacks a sentence terminator or has excessive punctuation.

        Excessive means at least two runs such as ``!!``, and more than one per three words.
        """
        has_excessive_punctuation = let(
            regexp_count(line, lit(_REPEATED_PUNCTUATION)),
            lambda n_runs: (n_runs >= 2) & (3 * n_runs > word_count(line)),
        )
        return ~line.rlike(_SENTENCE_END) | has_excessive_punctuation


def clean_lines(docs: DataFrame, rules: LineRules | None = None) -> DataFrame:
    """Add ``clean_text``, with rule-violating lines removed, and a ``kept`` flag.

    ``n_<rule>_lines`` counts the removed lines, and ``lost_share`` is the fraction of characters
    removed, excluding line breaks. The following metrics are computed on the original text:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once;
    * ``base_failed``: the text has too few words, or too many repeated ones.

    A document is kept unless ``base_failed`` is true or more than ``max_lost_percent`` is removed.
    Null text is treated as empty: all metrics are 0 and it is not kept. Rows are evaluated
    independently, without truncation or deduplication. Empty input produces empty output.
    """
    rules = rules or LineRules()
    text = text_or_empty()
    results = struct(
        _compute_text_metrics(text).alias("before"),
        let(_classify_lines(text, rules), _summarize_cleaning).alias("after"),
    )
    annotated = Annotated.by_expression(docs, results)
    before = annotated["before"]
    after = annotated["after"]
    is_repetitive = (
        100 * before["n_repeat_words"] > rules.max_repeated_percent * before["n_words"]
    )
    base_failed = (before["n_words"] < rules.min_words) | is_repetitive
    return annotated.with_columns(
        **{metric: before[metric] for metric in TEXT_METRICS},
        base_failed=base_failed,
        kept=~base_failed
        & (100 * after["lost"] <= rules.max_lost_percent * after["chars"]),
        **{f"n_{rule}_lines": after[rule] for rule in RULES},
        lost_share=after["lost"] / greatest(after["chars"], lit(1)),
        clean_text=after["text"],
    )


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _classify_lines(text: Column, rules: LineRules) -> Column:
    return transform(
        split(text, "\n"),
        lambda line: struct(line.alias("line"), rules.broken_rule(line).alias("rule")),
    )


def _summarize_cleaning(lines: Column) -> Column:
    def count_chars(selected_lines: Column) -> Column:
        return length(array_join(selected_lines["line"], "")).cast("long")

    def count_violations(rule: str) -> Column:
        return (
            size(F.filter(lines, lambda line: line["rule"] == rule))
            .cast("long")
            .alias(rule)
        )

    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
    return struct(
        array_join(valid_lines["line"], "\n").alias("text"),
        count_chars(lines).alias("chars"),
        count_chars(F.filter(lines, lambda line: line["rule"].isNotNull())).alias(
            "lost"
        ),
        *map(count_violations, RULES),
    )


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL)),
            let(non_blank_lines, _count_duplicates),
            when(
                size(words) > _WINDOW_WORDS,
                let(_sliding_windows(words), _count_repeated_window_words),
            ).otherwise(0),
        )
        named_values = zip(values, TEXT_METRICS, strict=True)
        return struct(*(value.cast("long").alias(name) for value, name in named_values))

    return let(split_on_whitespace(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _sliding_windows(words: Column) -> Column:
    # Fetch words by index, because ``slice`` inside a lambda copies the whole array.
    return transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS),
        lambda start: concat_ws(
            " ", *(get(words, start + k) for k in range(_WINDOW_WORDS))
        ),
    )


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, skipping the sort if there are none."""

    def count_words(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window, next_window = (
                get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        spans = transform(
            starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(spans)))

    indexed_windows = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    return when(
        _count_duplicates(windows) > 0, let(sort_array(indexed_windows), count_words)
    ).otherwise(0)
