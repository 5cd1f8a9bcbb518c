"""Text quality scoring with an additive model over language-agnostic features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from transitloom.llm.additive_model import AdditiveModel, fit_additive_model
from transitloom.llm.batches import Tokens, apply_text_kernel, utf8_bytes
from transitloom.llm.documents import Annotated, label_counts, training_sample

MIN_SCORE = 0.3

# Character classes whose fraction of the text is used as a feature.
_CHARACTER_KINDS = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}

# The model's features, in order.
FEATURE_NAMES = (
    *_CHARACTER_KINDS,
    "words",
    "words_per_line",
    "word_length",
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
)

_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 4
_GOLDEN_RATIO_HASH = np.uint64(0x9E3779B97F4A7C15)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 10_000
) -> AdditiveModel:
    """Fit a quality model from ``labels``, rows of ``(doc_id, quality)`` with quality 0 or 1.

    At most ``rows_per_label`` documents are sampled per label, weighted to represent the full
    class. Features are computed on the executors, so no text is collected to the driver. Labels
    that are null, have another value or match no document are ignored; an id with both labels
    counts for both. With no labels, the model scores every text 0.5.
    """
    valid_labels = labels.where(col("quality").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).distinct()
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = label_counts(valid_labels, "label")

    feature_struct = apply_text_kernel(
        lambda texts: {"all": list(extract_text_features(texts))}, "all array<double>"
    )
    sample = training_sample(docs, valid_labels, counts, rows_per_label)
    rows = sample.select(
        "doc_id", "label", feature_struct["all"].alias("signals")
    ).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")])

    features = (
        pc.list_flatten(rows["signals"]).to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    targets = rows["label"].to_numpy()
    class_totals = np.array([counts.get(label, 0) for label in (0, 1)])
    weights = class_totals[targets] / np.bincount(targets, minlength=2)[targets]
    return fit_additive_model(features, targets, weights)


def score_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (probability of quality 1) and ``predicted`` (``score >= min_score`` as 0/1).

    The score depends only on the full text, so duplicate rows get identical results. Null text is
    scored as empty text, whose features are all 0. Empty input produces empty output.
    """
    scored = _annotate(docs, model)
    return scored.with_columns(
        "score", predicted=(scored["score"] >= min_score).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts as quality 1, preserving the input schema."""
    scored = _annotate(docs, model)
    return scored.where(scored["score"] >= min_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and columns ``FEATURE_NAMES``, mostly 0-1 ratios."""
    words = Tokens.words(texts)
    lines = Tokens.lines(texts)
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    repeats_previous = np.zeros(len(words.codes), bool)
    repeats_previous[1:] = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    return np.column_stack(
        [
            _character_ratios(texts),
            words.counts,
            words.counts / np.maximum(lines.counts, 1),
            words.mean(word_lengths),
            words.mean(word_lengths <= _SHORT_WORD_BYTES),
            _repeated_ngram_ratio(words, 1),
            words.mean(repeats_previous),
            _repeated_ngram_ratio(words, _PHRASE_WORDS),
            _repeated_ngram_ratio(lines, 1),
        ]
    )


def _annotate(docs: DataFrame, model: AdditiveModel) -> Annotated:
    def score_texts(texts: pa.Array) -> dict:
        return {"score": model.probability(extract_text_features(texts))}

    return Annotated.by_expression(docs, apply_text_kernel(score_texts, "score double"))


def _character_ratios(texts: pa.Array) -> np.ndarray:
    other_class = len(_CHARACTER_KINDS)
    byte_to_class = np.full(256, other_class, np.uint8)
    for class_index, characters in enumerate(_CHARACTER_KINDS.values()):
        byte_to_class[list(characters.encode())] = class_index
    data, offsets = utf8_bytes(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(
        np.arange(len(texts)) * (other_class + 1), sizes
    ) + byte_to_class.take(data)
    counts = np.bincount(bin_indices, minlength=len(texts) * (other_class + 1)).reshape(
        -1, other_class + 1
    )
    return counts[:, :other_class] / np.maximum(sizes, 1)[:, None]


def _repeated_ngram_ratio(tokens: Tokens, ngram_size: int) -> np.ndarray:
    """Return, per text, the fraction of tokens that start an n-gram seen earlier in that text."""
    n_ngrams = max(len(tokens.codes) - ngram_size + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes = (
            hashes + tokens.codes[offset : offset + n_ngrams].astype(np.uint64)
        ) * _GOLDEN_RATIO_HASH
    text_indices = tokens.owners[:n_ngrams]
    # Pack the text index into the high bits so that one sort groups each text's duplicate n-grams.
    index_bits = len(tokens.counts).bit_length()
    keys = text_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
    keys = np.sort(keys[text_indices == tokens.owners[ngram_size - 1 :]])
    repeat_text_indices = (keys[1:][keys[1:] == keys[:-1]] >> (64 - index_bits)).astype(
        np.int64
    )
    return np.bincount(repeat_text_indices, minlength=len(tokens.counts)) / np.maximum(
        tokens.counts, 1
    )
