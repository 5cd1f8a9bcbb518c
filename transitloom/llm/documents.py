"""Helpers for keying documents, annotating them with results, and sampling training rows.

Operators work on narrow tables keyed by ``DOCUMENT_KEY``: the id and a hash of the text. Ids may
therefore be null or duplicated. Rows with the same id and text are duplicates of one document,
and null ids sort last.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from transitloom.functions.barriers import with_inlining_barrier
from transitloom.llm.columns import deterministic_uniform, text_or_empty
from transitloom.operators.common.keys import first_per_key, top_n_per_key

DOCUMENT_KEY = ["sort_id", "text_hash"]
NULL_ID_SENTINEL = 2**63 - 1
MAX_LABELS = 256


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, followed by ``columns``."""
    key = (
        expr.alias(name)
        for name, expr in zip(DOCUMENT_KEY, _document_key_columns(), strict=True)
    )
    return docs.select(*key, *columns)


@dataclass(frozen=True)
class Annotated:
    """Documents with a result struct, in helper columns named to avoid collisions with the input.

    ``annotated["field"]`` returns a field of that struct.
    """

    rows: DataFrame
    result: str
    key: tuple[str, ...] = ()

    @classmethod
    def by_expression(cls, docs: DataFrame, result: Column) -> "Annotated":
        """Compute the struct ``result`` once for each row."""
        name = _unique_column_name(docs, "result")
        return cls(docs.withColumn(name, with_inlining_barrier(result)), name)

    @classmethod
    def by_table(cls, docs: DataFrame, results: DataFrame) -> "Annotated":
        """Left join to ``results``, which must have at most one row per ``DOCUMENT_KEY``."""
        name, *key = (
            _unique_column_name(docs, base) for base in ("result", *DOCUMENT_KEY)
        )
        value_columns = [
            column for column in results.columns if column not in DOCUMENT_KEY
        ]
        packed = results.select(*DOCUMENT_KEY, struct(*value_columns)).toDF(*key, name)
        keyed_docs = docs.withColumns(
            dict(zip(key, _document_key_columns(), strict=True))
        )
        return cls(keyed_docs.join(packed, key, "left"), name, tuple(key))

    def __getitem__(self, field: str) -> Column:
        return col(self.result)[field]

    @property
    def copy_number(self) -> Column:
        """Zero-based row number per document. Requires ``by_table`` and adds no extra shuffle."""
        return row_number().over(Window.partitionBy(*self.key).orderBy(*self.key)) - 1

    def with_columns(self, *fields: str, **columns: Column) -> DataFrame:
        """Return the documents with the given result ``fields`` and extra ``columns`` added."""
        new_columns = {**{field: self[field] for field in fields}, **columns}
        return self.rows.withColumns(new_columns).drop(self.result, *self.key)

    def where(self, condition: Column) -> DataFrame:
        """Filter the documents by ``condition``, returning only the input columns."""
        return self.repeated(condition.cast("int"))

    def repeated(self, num_copies: Column) -> DataFrame:
        """Replicate each document ``num_copies`` times, returning only the input columns."""
        count_col = _unique_column_name(self.rows, "times")
        df = self.rows.withColumn(count_col, num_copies).drop(self.result, *self.key)
        return df.withColumn(count_col, explode(array_repeat(lit(0), count_col))).drop(
            count_col
        )


def label_counts(df: DataFrame, label_col: str) -> dict:
    """Count the rows per non-null label, sorted by label. Raise above ``MAX_LABELS`` labels."""
    counts = (
        df.where(col(label_col).isNotNull())
        .groupBy(label_col)
        .count()
        .take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(
            f"More than {MAX_LABELS} different labels; is this the right column?"
        )
    return dict(sorted(counts))


def training_sample(
    docs: DataFrame, labels: DataFrame, counts: dict, rows_per_label: int
) -> DataFrame:
    """Sample at most ``rows_per_label`` rows of ``(doc_id, text, label)`` per label, by id hash.

    ``labels`` has rows of ``(doc_id, label)``, and ``counts`` is their ``label_counts``. Null ids
    are excluded, and a duplicate id uses the text that sorts last. Each label is downsampled first
    to avoid a full sort, and only the sampled texts are shuffled.
    """
    sizes = (when(col("label") == label, count) for label, count in counts.items())
    sample_key = deterministic_uniform("training", "doc_id")
    is_candidate = sample_key * coalesce(*sizes, lit(0)) < 2 * rows_per_label + 50
    candidates = (
        labels.select("label", "doc_id").dropna().where(is_candidate).distinct()
    )
    sampled_ids = top_n_per_key(
        candidates, ["label"], [sample_key, "doc_id"], rows_per_label, "rank"
    ).drop("rank")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = texts.join(broadcast(sampled_ids), "doc_id")
    return first_per_key(sample, ["label", "doc_id"], desc("text"))


def _document_key_columns() -> tuple[Column, Column]:
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)), xxhash64("text")


def _unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
