"""Trains the attention model on a full corpus and scores every document with it and with a unigram baseline."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from giftloom.functions.vectors import elementwise_sum
from giftloom.llm import buffers
from giftloom.llm.attention import Model, ModelConfig, Weights, iter_batches
from giftloom.llm.lexicon import TokenizedBlock, TokenizerConfig, map_tokenized
from giftloom.llm.tables import stored, select_texts
from giftloom.models import arrays

# Additive smoothing constant for the unigram baseline's word counts.
SMOOTHING = 0.1

# Shuffle buffer size in bytes of token ids. Context windows are shuffled within each buffer.
BYTES_PER_SHUFFLE = 8 * 2**20

# Task results are split into this many slices, which are summed in parallel.
NUM_SLICES = 128

ENCODED_SCHEMA = "doc_id long, held_out boolean, ids binary, n_words long, known_words long, log_counts double, vocabulary long"

# The concatenated token ids of a batch of documents, and each document's offset into them.
Documents = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for one AdaGrad epoch, split into ``rounds`` that each double the fraction of documents seen."""

    shape: ModelConfig = ModelConfig()
    rounds: int = 4
    learning_rate: float = 0.2
    seed: int = 0


def score_documents(
    documents: DataFrame,
    held_out: Column,
    model_path: str,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train the attention model and a unigram baseline, then score every row with both.

    Return ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_pieces, perplexity``.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. Both models train on all rows
    where ``held_out`` is false; null counts as held out. ``score`` is the attention model's log10 probability of the
    text's ``n_pieces`` SentencePiece ids, and ``perplexity`` is per piece. ``base_score`` is the log10 probability of
    its ``n_tokens`` tokens under the smoothed unigram model (c + 0.1) / (N + 0.1 * (V + 1)), where c is the token's
    training count, N is ``train_tokens`` and V is the vocabulary size. ``n_known`` counts the tokens with c > 0.

    Null or empty text is scored as just EOS, and long texts are not truncated. Duplicate rows are each counted and
    scored. With no training rows, the model is uniform and the base score is 0. Other columns are used only to
    evaluate ``held_out``.
    """
    processor = SentencePieceProcessor(model_file=model_path)
    encoded = stored(_tokenize(documents, held_out, processor), "subwords")
    train_docs = encoded.filter(~F.col("held_out"))
    n_train_docs, n_train_words = train_docs.agg(
        F.count("*"), F.zeroifnull(F.sum("n_words"))
    ).first()
    vocabulary_size = encoded.agg(F.zeroifnull(F.sum("vocabulary"))).first()[0] + (
        n_train_docs > 0
    )
    log_total = math.log10(
        n_train_words + n_train_docs + SMOOTHING * (vocabulary_size + 1)
    )

    n_tokens = F.col("n_words") + 1
    n_pieces = (F.octet_length("ids") / 4 - 1).cast("long")
    return with_scores(
        encoded, train(train_docs, processor.vocab_size(), training)
    ).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known_words") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + math.log10(n_train_docs + SMOOTHING)
            - n_tokens * log_total
        ).alias("base_score"),
        "score",
        n_pieces.alias("n_pieces"),
        F.pow(10, -F.col("score") / n_pieces).alias("perplexity"),
    )


def train(
    encoded: DataFrame,
    vocabulary_size: int,
    training: TrainingConfig = TrainingConfig(),
) -> Model:
    """Train a next-token prediction model on the ``ids`` column of the materialized table ``encoded``.

    In each round, every task trains a model replica on its partition of that round's documents. Each weight is then
    averaged across replicas, weighted by its squared gradients (Matena and Raffel, 2022), so one task's update for a
    rare token is not diluted by the thousands of tasks that never saw it. Only the fixed-size model is broadcast and
    collected. The weights depend slightly on the table's partitioning, but task retries are deterministic.
    """
    token_counts = _sum_over_tasks(
        encoded, partial(_count_token_ids, size=vocabulary_size), vocabulary_size
    )
    model = Model.from_counts(token_counts, training.shape, training.seed)
    # Row 0 of the state holds the weights, and row 1 holds AdaGrad's accumulated squared gradients.
    flat_weights = np.concatenate(model.weights, axis=None)
    state = np.stack([flat_weights, np.ones_like(flat_weights)])
    bucket = F.pmod(
        F.xxhash64("doc_id", F.lit(training.seed)), F.lit(2 ** (training.rounds - 1))
    )
    for round_index in range(training.rounds):
        broadcast_state = encoded.sparkSession.sparkContext.broadcast((model, state))
        docs = encoded.filter(bucket.between(2**round_index // 2, 2**round_index - 1))
        sums = _sum_over_tasks(
            docs,
            partial(_train_replica, shared=broadcast_state, training=training),
            state.size + 1,
        )
        broadcast_state.destroy()
        state = _merged(state, sums)
    return replace(model, weights=_unflatten_weights(state[0], model.weights))


def with_scores(encoded: DataFrame, model: Model) -> DataFrame:
    """Add a ``score`` column with the log10 probability of all ``ids`` after the first, or 0 if ``ids`` is null."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_udf(packed_ids: pa.Array) -> pa.Array:
        _retain_freed_memory()
        scorer = broadcast_model.value
        log_probs = np.zeros(len(packed_ids))
        for batch in iter_batches(
            *_unpack_token_ids(packed_ids), scorer.shape.context, scorer.shape.overlap
        ):
            np.add.at(log_probs, batch.documents, scorer.log_probabilities(batch))
        return pa.array(log_probs / math.log(10))

    return encoded.withColumn("score", score_udf("ids"))


def _tokenize(
    documents: DataFrame, held_out: Column, processor: SentencePieceProcessor
) -> DataFrame:
    """Encode each text with BOS and EOS tokens, and compute its unigram statistics from the training word counts."""
    broadcast_processor = documents.sparkSession.sparkContext.broadcast(processor)

    def encode_words(words: list[str]) -> list[list[int]]:
        return broadcast_processor.value.encode(words, num_threads=1)

    def to_table(block: TokenizedBlock) -> pa.Table:
        is_known = (block.counts > 0)[block.slots]
        log_counts = np.log10(block.counts + SMOOTHING)[block.slots]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.counted,
                "ids": block.ids,
                "n_words": block.n_chunks,
                "known_words": buffers.row_sums(is_known, block.n_chunks),
                "log_counts": buffers.row_sums(log_counts, block.n_chunks),
                "vocabulary": np.pad([block.vocabulary], (0, len(block.ids) - 1)),
            }
        )

    texts = select_texts(documents, held_out.eqNullSafe(False).alias("learned"))
    config = TokenizerConfig(
        _split_lowercase_words,
        encode_words,
        (processor.bos_id(),),
        (processor.eos_id(),),
    )
    return map_tokenized(
        texts, config, to_table, ENCODED_SCHEMA, counted=F.col("learned")
    )


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    data, offsets = buffers.to_bytes(tokens.flatten())
    is_nonempty = offsets[1:] > offsets[:-1]
    words = buffers.from_bytes(data, np.append(offsets[:-1][is_nonempty], offsets[-1]))
    return words, buffers.row_sums(is_nonempty, tokens.value_lengths().to_numpy())


def _retain_freed_memory() -> None:
    """Stop the C allocator from releasing each batch's memory to the OS, which causes page faults in the next batch.

    The allocator retains up to twice the size of the largest block freed so far, provided that block is under 32 MiB.
    The block allocated here is never accessed.
    """
    np.empty(31 * 2**20, np.uint8)


def _unpack_token_ids(packed_ids: pa.Array) -> Documents:
    data, offsets = buffers.to_bytes(packed_ids)
    return data.view("<u4"), offsets // 4


def _count_token_ids(doc_batches: Iterator[Documents], size: int) -> np.ndarray:
    target_ids = (
        np.delete(ids, offsets[offsets < len(ids)]) for ids, offsets in doc_batches
    )
    return sum((np.bincount(ids, minlength=size) for ids in target_ids), np.zeros(size))


def _unflatten_weights(flat_weights: np.ndarray, template: Weights) -> Weights:
    """Split ``flat_weights`` into views that match the layer shapes of ``template``."""
    parts = np.split(flat_weights, np.cumsum([layer.size for layer in template[:-1]]))
    return Weights(*[part.reshape(layer.shape) for part, layer in zip(parts, template)])


def _train_replica(
    doc_batches: Iterator[Documents], shared: Broadcast, training: TrainingConfig
) -> np.ndarray:
    """Train a model replica on one partition and return its update as a flat array.

    The array holds each weight's delta times its newly accumulated squared gradients, then those squared gradients,
    and finally a flag that is 1 if any of them is non-zero.
    """
    _retain_freed_memory()
    model, initial_state = shared.value
    state = initial_state.copy()
    rng = np.random.default_rng(training.seed)
    weights, sq_grad_sums = (
        _unflatten_weights(row, model.weights)._asdict() for row in state
    )
    model = replace(model, weights=Weights(**weights))
    for ids, offsets in doc_batches:
        for batch in iter_batches(
            ids, offsets, model.shape.context, overlap=0, draw=rng
        ):
            for layer, indices, gradient in model.gradients(batch):
                sq_grad_sums[layer][indices] = total = (
                    sq_grad_sums[layer][indices] + gradient**2
                )
                weights[layer][indices] -= (
                    training.learning_rate * gradient / np.sqrt(total)
                )
    deltas, sq_grads = state - initial_state
    return np.concatenate([deltas * sq_grads, sq_grads, [sq_grads.any()]])


def _merged(state: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the state after a round, given the ``_train_replica`` updates summed across tasks."""
    (weighted_deltas, sq_grads), n_replicas = sums[:-1].reshape(state.shape), max(
        sums[-1], 1
    )
    return (
        state
        + [weighted_deltas / np.where(sq_grads > 0, sq_grads, 1), sq_grads / n_replicas]
    ).astype(state.dtype)


def _sum_over_tasks(
    encoded: DataFrame, map_fn: Callable[[Iterator[Documents]], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``map_fn`` to each partition's documents and sum the resulting arrays of length ``size`` elementwise."""
    width = math.ceil(size / NUM_SLICES)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = map_fn(
            _unpack_token_ids(batch["ids"])
            for batch in buffers.split_batches_by_size(
                batches, "ids", BYTES_PER_SHUFFLE
            )
        )
        slices = np.pad(values, (0, NUM_SLICES * width - size)).reshape(
            NUM_SLICES, width
        )
        nonzero_indices = np.flatnonzero(slices.any(axis=1))
        yield pa.record_batch(
            {
                "slice": nonzero_indices,
                "numbers": arrays.from_matrix(slices[nonzero_indices]),
            }
        )

    partials = encoded.select("ids").mapInArrow(
        map_partition, "slice long, numbers array<double>"
    )
    sums = (
        partials.groupBy("slice")
        .agg(elementwise_sum("numbers").alias("numbers"))
        .toArrow()
    )
    total = np.zeros((NUM_SLICES, width))
    total[sums["slice"].to_numpy()] = np.reshape(
        arrays.column(sums, "numbers").flatten(), (-1, width)
    )
    return total.ravel()[:size]
