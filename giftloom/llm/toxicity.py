"""Toxicity scoring with a classifier chain (Read et al., 2011) of sparse logistic regression models.

Categories are predicted in order, and each model takes the preceding categories' probabilities as input. Training
uses out-of-fold probabilities, so later models rely on them only to the extent that they generalize to unseen text.

Each model also uses marker features: words, word prefixes and punctuation runs that indicate its category. These are
binary and have non-negative weights. A log-length feature controls for markers that occur by chance.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftloom.llm import buffers
from giftloom.llm.tables import sanitize_text, stored, select_texts
from giftloom.models.arrays import column, sigmoid, to_lists

BYTES_PER_BATCH = 2**19
STEM_BYTES = 5

# Classifies each byte as whitespace (0), word character (1) or punctuation (2).
BYTE_KINDS = np.array(
    [
        0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    "u1",
)

# Minimum likelihood-ratio statistic for a marker's enrichment in its category: p = 0.001 at one degree of freedom.
MIN_CHI_SQUARED = 10.83

# The length feature is nearly constant for texts well below this many bytes.
SHORT_TEXT_LENGTH = 1000

# L2 penalty on the weights of the length feature and the preceding categories.
CHAIN_PENALTY = 0.01

ALL_FOLDS = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: at most ``max_documents`` labeled documents, and at most ``max_markers`` markers per model.

    A marker's L2 penalty is ``penalty`` divided by its likelihood-ratio statistic (``evidence``), so weakly supported
    markers only fit the residual.
    """

    max_documents: int = 50_000
    max_markers: int = 4096
    folds: int = 3
    penalty: float = 2.0
    iterations: int = 120


class PresenceMatrix(NamedTuple):
    """A sparse binary matrix over ``size`` documents, stored as (document, marker) index pairs."""

    size: int
    documents: np.ndarray
    markers: np.ndarray


class CategoryClassifier(NamedTuple):
    """The model for one category. ``chain_weights`` covers the intercept, log length and preceding categories."""

    marker_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, presence: PresenceMatrix, earlier: np.ndarray) -> np.ndarray:
        marker_scores = np.bincount(
            presence.documents, self.marker_weights[presence.markers], presence.size
        )
        return sigmoid(
            marker_scores + self.chain_weights[0] + earlier @ self.chain_weights[1:]
        )


class ClassifierChain(NamedTuple):
    """One classifier per category, in the order of ``categories``, sharing the hashed ``markers`` as features."""

    categories: tuple[str, ...]
    markers: np.ndarray
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each category for each text."""
        presence = _build_presence_matrix(_extract_features(texts, self.markers))
        chain_features = _log_lengths(pc.binary_length(texts))
        for model in self.links:
            chain_features = np.c_[
                chain_features, model.predict(presence, chain_features)
            ]
        return chain_features[:, 1:]


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has a ``doc_id`` and a 0/1 column for each of the ``categories``.

    Sampling by id hash, term counting and feature selection run in Spark. Marker occurrences are collected to the
    driver, but texts are not. A null label excludes the document for that category, and conflicting labels resolve to
    positive. Rows with a null id are ignored, and rows sharing an id are deduplicated by keeping the minimum text.
    A category with no positive examples gets a probability near 0.
    """
    targets = F.array(
        *[F.max(F.col(name).cast("boolean")).cast("double") for name in categories]
    ).alias("targets")
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(targets)
        .orderBy(F.xxhash64("doc_id"))
        .limit(training.max_documents)
    )
    sample = (
        select_texts(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "targets")
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(training.folds))
    sample = stored(
        sample.agg(F.min("text").alias("text")).withColumn("fold", fold), "labelled"
    )

    selected = _select_features(sample, len(categories), training)
    markers, marker_indices = np.unique(
        selected["term"].to_numpy(), return_inverse=True
    )

    @F.arrow_udf("array<int>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return _extract_features(texts, markers)

    features_df = sample.withColumns(
        {"found": extract_features_udf("text"), "bytes": F.octet_length("text")}
    )
    train_table = features_df.drop("text").toArrow().sort_by("doc_id")
    presence = _build_presence_matrix(column(train_table, "found"))
    folds = train_table["fold"].to_numpy()
    all_targets = (
        np.array(column(train_table, "targets").flatten())
        .reshape(-1, len(categories))
        .T
    )

    models, chain_features = [], _log_lengths(train_table["bytes"])
    for category, targets in enumerate(all_targets):
        fold_models = {}
        for held_out in _held_out_folds(category, len(categories), training):
            mask = (selected["category"].to_numpy() == category) & (
                selected["held_out"].to_numpy() == held_out
            )
            evidence = np.bincount(
                marker_indices[mask],
                selected["evidence"].to_numpy()[mask],
                len(markers),
            )
            train_targets = np.where(folds == held_out, np.nan, targets)
            fold_models[held_out] = _fit_link(
                presence, evidence, chain_features, train_targets, training
            )
        models.append(fold_models.pop(ALL_FOLDS))
        if fold_models:
            out_of_fold_probs = sum(
                model.predict(presence, chain_features) * (folds == held_out)
                for held_out, model in fold_models.items()
            )
            chain_features = np.c_[chain_features, out_of_fold_probs]
    return ClassifierChain(tuple(categories), markers, tuple(models))


def predict_probabilities(text: Column, chain: ClassifierChain) -> Column:
    """Return a struct of per-category probabilities for the untruncated ``text``. Null text is treated as empty."""

    @F.arrow_udf(", ".join(f"`{name}` double" for name in chain.categories))
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(chain.predict(texts).T.copy()), chain.categories
        )

    return predict_udf(sanitize_text(text))


def _extract_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> pa.ListArray:
    """Return each text's distinct term hashes or, given a ``vocabulary``, the indices of the terms found in it."""
    chunks = [pa.array([], pa.list_(pa.int64() if vocabulary is None else pa.int32()))]
    for batch in buffers.split_batches_by_size(
        [pa.record_batch({"text": texts})], "text", BYTES_PER_BATCH
    ):
        data, offsets = buffers.to_bytes(pc.utf8_lower(batch["text"]))
        starts, lengths, counts = buffers.runs(BYTE_KINDS.take(data), offsets)
        words, stems = (
            buffers.hash_spans(data, starts, size)
            for size in (lengths, np.minimum(lengths, STEM_BYTES))
        )
        terms = np.column_stack([words, stems]).ravel().view(np.int64)
        counts = 2 * counts
        if vocabulary is not None:
            indices = pc.index_in(terms, vocabulary)
            terms = np.array(indices.drop_null())
            counts = buffers.row_sums(np.array(indices.is_valid()), counts)
        terms, counts = buffers.distinct_by_row(terms, counts)
        chunks.append(to_lists(counts, pa.array(terms)))
    return pa.concat_arrays(chunks)


def _extract_features(texts: pa.Array, markers: np.ndarray) -> pa.ListArray:
    return _extract_terms(texts, pa.array(markers))


def _build_presence_matrix(found: pa.ListArray) -> PresenceMatrix:
    return PresenceMatrix(
        len(found),
        np.repeat(np.arange(len(found)), found.value_lengths()),
        found.flatten().to_numpy(),
    )


def _log_lengths(lengths: pa.Array) -> np.ndarray:
    return np.log1p(np.array(lengths) / SHORT_TEXT_LENGTH)[:, None]


def _held_out_folds(
    category: int, num_categories: int, training: TrainingConfig
) -> list[int]:
    """Return the held-out fold of each model to fit. The last category needs no out-of-fold predictions."""
    return [ALL_FOLDS, *range(training.folds if category < num_categories - 1 else 0)]


def _select_features(
    sample: DataFrame, num_categories: int, training: TrainingConfig
) -> pa.Table:
    """Select each model's markers as ``category, held_out, term``, excluding its held-out fold to avoid leakage."""
    model_keys = [
        (category, fold)
        for category in range(num_categories)
        for fold in _held_out_folds(category, num_categories, training)
    ]
    count_exprs = [
        F.count_if(
            (F.col("fold") != held_out) & (F.col("targets")[category] == label)
        ).alias(f"n{index}_{label}")
        for index, (category, held_out) in enumerate(model_keys)
        for label in (0, 1)
    ]
    totals = sample.agg(*count_exprs).first()

    def compute_g_statistic(index: int) -> Column:
        positives = F.col(f"n{index}_1")
        negatives = F.col(f"n{index}_0")
        base_rate = (totals[f"n{index}_1"] + 0.5) / (
            totals[f"n{index}_1"] + totals[f"n{index}_0"] + 1
        )
        expected = (positives + negatives) * base_rate, (positives + negatives) * (
            1 - base_rate
        )
        contributions = [
            observed * F.log(F.greatest(observed, F.lit(1)) / mean)
            for observed, mean in zip((positives, negatives), expected)
        ]
        return F.when(
            positives > expected[0], 2 * (contributions[0] + contributions[1])
        )

    @F.arrow_udf("array<long>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        return _extract_terms(texts)

    term_counts = (
        sample.select(
            "fold", "targets", F.explode(extract_terms_udf("text")).alias("term")
        )
        .groupBy("term")
        .agg(*count_exprs)
    )
    scores_by_model = F.array(
        *[
            F.struct(*map(F.lit, key), compute_g_statistic(index))
            for index, key in enumerate(model_keys)
        ]
    )
    scored_df = term_counts.select(
        "term", F.inline(scores_by_model).alias("category", "held_out", "evidence")
    )
    rank = F.row_number().over(
        Window.partitionBy("category", "held_out").orderBy(F.desc("evidence"), "term")
    )
    ranked_df = scored_df.filter(F.col("evidence") >= MIN_CHI_SQUARED).withColumn(
        "rank", rank
    )
    return ranked_df.filter(F.col("rank") <= training.max_markers).toArrow()


def _fit_link(
    presence: PresenceMatrix,
    evidence: np.ndarray,
    earlier: np.ndarray,
    targets: np.ndarray,
    training: TrainingConfig,
) -> CategoryClassifier:
    """Fit L2-regularized logistic regression to the non-NaN ``targets`` using Rprop (Igel and Hüsken, 2000)."""
    is_labeled = ~np.isnan(targets)
    num_markers = len(evidence)
    mask = is_labeled[presence.documents] & (evidence > 0)[presence.markers]
    presence = PresenceMatrix(
        presence.size, presence.documents[mask], presence.markers[mask].astype(np.intp)
    )
    weights = np.zeros(num_markers + 1 + earlier.shape[1])
    weights[num_markers] = np.log(
        (np.sum(targets == 1) + 1e-6) / (np.sum(targets == 0) + 1)
    )
    penalties = np.r_[
        training.penalty / np.maximum(evidence, MIN_CHI_SQUARED),
        0,
        [CHAIN_PENALTY] * earlier.shape[1],
    ]
    step_sizes = np.full_like(weights, 0.1)
    last_sign = np.zeros_like(weights)
    model = CategoryClassifier(weights[:num_markers], weights[num_markers:])
    for _ in range(training.iterations):
        errors = np.where(is_labeled, model.predict(presence, earlier) - targets, 0)
        marker_gradient = np.bincount(
            presence.markers, errors[presence.documents], num_markers
        )
        gradient = (
            np.r_[marker_gradient, errors.sum(), errors @ earlier] + penalties * weights
        )
        sign_changed = gradient * last_sign < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_changed, gradient * last_sign > 0], [0.5, 1.2], 1),
            1,
        )
        last_sign = np.where(sign_changed, 0, np.sign(gradient))
        weights -= step_sizes * last_sign
        np.maximum(model.marker_weights, 0, out=model.marker_weights)
    return model
