"""Helpers for generating synthetic test documents, including edge cases."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import create_df

SCHEMA = "doc_id bigint, text string"
LONG_ID = 1000

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "sort_id text_hash _result _sort_id _text_hash _times __result node group rows bytes tokens "
    "label line words key count position component"
).split()


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").encode().lower().decode()


def random_sentence(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a sentence of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words)) + "."


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new words."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{seed}x{position}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with at most three partitions."""
    return create_df(spark, rows, SCHEMA).coalesce(3)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\r\n"),
    (4, "one"),
    (5, random_sentence(5, 40)),
    (5, random_sentence(5, 40)),
    (6, random_sentence(6, 40)),
    (6, random_sentence(7, 40)),
    (None, random_sentence(5, 40)),
    (None, None),
    (-8, "Ünï côde 🚏 ÄÖ ß.\n\nÜnï côde 🚏 ÄÖ ß.\n"),
    (LONG_ID, random_sentence(9, 60_000, vocabulary=10**6)),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Load ``EDGE_CASE_ROWS`` with null ``lang``/``source`` and ``mine`` in conflicting columns."""
    null_string = lit(None).cast("string")
    extra_columns = {
        "lang": null_string,
        "source": null_string,
        **dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")),
    }
    return create_documents_df(spark, EDGE_CASE_ROWS).withColumns(extra_columns)


def collect_and_assert_preserved(result_df: DataFrame) -> list[Row]:
    """Collect and return a result derived from ``create_edge_case_documents``.

    Assert that column names are unique and that all IDs and conflicting columns are preserved.
    """
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(row[0]) for row in EDGE_CASE_ROWS
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
    return rows
