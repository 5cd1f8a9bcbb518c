"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalized TF-IDF vector of hashed character n-grams. Each language
has several centroids from spherical k-means, to cover its different scripts, registers and text
lengths. A text is rejected if it is farther from its nearest centroid than nearly all labelled
texts of that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, percentile, when

from transitloom.llm.batches import decode_texts, apply_text_kernel
from transitloom.llm.columns import text_or_empty
from transitloom.llm.documents import Annotated, label_counts, training_sample

UNDETERMINED = "und"

_DIMENSION_BITS = 15
_DIMENSIONS = 1 << _DIMENSION_BITS
_MAX_NGRAM_LENGTH = 3
_CLUSTERING_PASSES = 8
_GOLDEN_RATIO_HASH = np.uint32(0x9E3779B1)
_SPACE_CODE = ord(" ")

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``languages`` labels each column of ``centroids``, so entries may repeat.

    ``min_similarity`` maps each language to the cosine similarity below which a text is rejected.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    min_similarity: dict[str, float]


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    clustered_rows: int = 1000,
    rejection_rate: float = 0.002,
) -> LanguageModel:
    """Fit a model on the ``(doc_id, text, lang)`` rows with a language and at least one letter.

    The centroids of a language are fitted on at most ``clustered_rows`` of its texts, in one task.
    Document frequencies and rejection thresholds are computed over all rows. Each threshold rejects
    a ``rejection_rate`` fraction of that language's own texts. If there are no usable rows, the
    model has no languages.
    """
    train_df = labelled.where(col("lang").isNotNull()).select(
        "doc_id",
        text_or_empty().alias("text"),
        col("lang").cast("string").alias("label"),
    )
    idf = _compute_idf(train_df)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        vectors = _tfidf_vectors(texts.sort_by("doc_id")["text"], idf)
        centroids = _spherical_k_means(
            [v for v in vectors if len(v[0])], centroids_per_language
        )
        return pa.table(
            {
                "label": pa.repeat(texts["label"][0], len(centroids)),
                "centroid": pa.array(
                    [centroid.tobytes() for centroid in centroids], pa.binary()
                ),
            }
        )

    sample = training_sample(
        train_df, train_df, label_counts(train_df, "label"), clustered_rows
    )
    clusters = sample.groupBy("label").applyInArrow(
        fit_centroids, "label string, centroid binary"
    )
    centroid_rows = sorted(clusters.collect())
    centroids = np.frombuffer(
        b"".join(row["centroid"] for row in centroid_rows), np.float32
    )
    languages = tuple(row["label"] for row in centroid_rows)
    model = LanguageModel(
        idf, centroids.reshape(-1, _DIMENSIONS).T.copy(), languages, {}
    )

    nearest = Annotated.by_expression(
        train_df, _predict_nearest_language(train_df.sparkSession, model)
    )
    # Rounding bounds the number of distinct values that the exact percentile has to count.
    threshold = percentile(floor(col("score") * 1000) / 1000, rejection_rate)
    correct_df = nearest.with_columns("lang", "score").where(
        col("lang") == col("label")
    )
    return replace(
        model, min_similarity=dict(correct_df.groupBy("lang").agg(threshold).collect())
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_lang``, its cosine ``score`` from 0 to 1, ``rejected`` and ``lang_pred``.

    ``lang_pred`` is the nearest language, or ``und`` if the score is below its rejection threshold.
    Predictions depend only on the text, which is not truncated. A null text or one with no letters
    is rejected with a score of 0 and ``und`` as its nearest language, as is every text if the model
    has no languages. Ties go to the first language by name, and duplicate rows get identical
    results. Empty input produces an empty result.
    """
    nearest = Annotated.by_expression(
        docs, _predict_nearest_language(docs.sparkSession, model)
    )
    prediction = when(nearest["rejected"], UNDETERMINED).otherwise(nearest["lang"])
    return nearest.with_columns(
        "score", "rejected", nearest_lang=nearest["lang"], lang_pred=prediction
    )


def _predict_nearest_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast((model.idf, model.centroids))
    languages = model.languages
    thresholds = model.min_similarity

    def predict(ngrams: np.ndarray, weights: np.ndarray) -> tuple[str, float, bool]:
        if not (len(ngrams) and languages):
            return UNDETERMINED, 0.0, True
        similarities = weights @ broadcast_model.value[1].take(ngrams, axis=0)
        language = languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        return language, score, score < thresholds.get(language, 0.0)

    def predict_batch(texts: pa.Array) -> dict:
        results = (
            predict(*vector)
            for vector in _tfidf_vectors(texts, broadcast_model.value[0])
        )
        return dict(
            zip(("lang", "score", "rejected"), zip(*results, strict=True), strict=True)
        )

    return apply_text_kernel(
        predict_batch, "lang string, score double, rejected boolean"
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task emits one count per dimension, plus its document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_DIMENSIONS + 1, np.int64)
        for batch in batches:
            for ngrams, _ in _count_ngrams(batch["text"]):
                counts[ngrams] += 1
                counts[-1] += len(ngrams) > 0
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"gram": nonzero, "texts": counts[nonzero]})

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "gram long, texts long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(_DIMENSIONS + 1)
    counts[totals["gram"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[SparseVector]:
    for ngrams, counts in _count_ngrams(texts):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]
        yield ngrams, weights / (np.linalg.norm(weights) or 1)


def _count_ngrams(texts: pa.Array) -> Iterator[SparseVector]:
    """Count the lowercased n-grams that contain a letter, treating non-letters as spaces."""
    char_map = np.zeros(0x110000, np.uint32)
    for text in decode_texts(texts):
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        letters = char_map.take(code_points)
        if not letters.all():
            for char in map(chr, np.unique(code_points[letters == 0])):
                char_map[ord(char)] = (
                    ord(char.lower()[0]) if char.isalpha() else _SPACE_CODE
                )
            letters = char_map.take(code_points)

        is_letter = letters != _SPACE_CODE
        hashes = letters * _GOLDEN_RATIO_HASH
        has_letter = is_letter
        ngrams = [hashes[has_letter]]
        for length in range(1, _MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + letters[length:]) * _GOLDEN_RATIO_HASH
            has_letter = has_letter[:-1] | is_letter[length:]
            ngrams.append(hashes[has_letter])
        yield np.unique(
            np.concatenate(ngrams) >> (32 - _DIMENSION_BITS), return_counts=True
        )


def _spherical_k_means(vectors: list[SparseVector], num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` unit centroids, seeded by binning on distinct n-gram count."""
    if not vectors:
        return np.zeros((0, _DIMENSIONS), np.float32)
    vectors = sorted(vectors, key=lambda vector: len(vector[0]))
    assignments = np.arange(len(vectors)) * num_clusters // len(vectors)
    for _ in range(_CLUSTERING_PASSES):
        sums = np.zeros((num_clusters, _DIMENSIONS), np.float32)
        for cluster, (ngrams, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, ngrams] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            (centroids[:, ngrams] @ weights).argmax() for ngrams, weights in vectors
        ]
    return centroids
