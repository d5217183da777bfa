"""SentencePiece encoding using a lookup table of the corpus's distinct marker-prefixed words, and decoding.

Token ids are stored as little-endian uint32 bytes, the format trainers read: ``numpy.frombuffer(ids, "<u4")``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from giftloom.llm.lexicon import (
    TokenizedBlock,
    TokenizerConfig,
    map_tokenized,
    split_before_spaces,
)
from giftloom.llm.tables import select_texts

WORD_BOUNDARY_MARKER = "▁"

# Probe string that any kind of normalization would change.
NORMALIZATION_PROBE = " Ａ  ﬁ\te\u0301 "


def encode(
    documents: DataFrame, model_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode each ``text`` and return ``doc_id, ids``, with the token ids wrapped in BOS and EOS.

    Each distinct word is tokenized once for the whole corpus. Concatenating the per-word ids matches SentencePiece's
    output for the full text as long as no piece crosses a word boundary. Models that have such pieces or normalize
    their input are rejected. ``round_trip`` adds a ``decoded`` column, computed in the same tasks.

    Every input row produces an output row, including duplicates and rows with a null id. Null or empty text yields
    only BOS and EOS, long texts are not truncated, and other columns are ignored.
    """
    processor = SentencePieceProcessor(model_file=model_path)
    _require_separable_words(processor)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(processor)
    marker_only_ids = [processor.piece_to_id(WORD_BOUNDARY_MARKER)]

    def encode_words(words: list[str]) -> list[list[int]]:
        # SentencePiece re-adds the leading marker itself, unless the rest of the word is empty.
        return [
            ids or marker_only_ids
            for ids in broadcast_model.value.encode(
                [word[1:] for word in words], num_threads=1
            )
        ]

    def to_table(block: TokenizedBlock) -> pa.Table:
        extra_columns = (
            {"decoded": _decode_ids(block.ids, broadcast_model.value)}
            if round_trip
            else {}
        )
        return pa.table({"doc_id": block.doc_ids, "ids": block.ids} | extra_columns)

    config = TokenizerConfig(
        marked_words, encode_words, (processor.bos_id(),), (processor.eos_id(),)
    )
    schema = (
        "doc_id long, ids binary, decoded string"
        if round_trip
        else "doc_id long, ids binary"
    )
    return map_tokenized(select_texts(documents), config, to_table, schema)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing one. Null ids decode to null."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(
        SentencePieceProcessor(model_file=model_path)
    )

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, broadcast_model.value)

    return encoded_df.withColumn("decoded", decode_udf("ids"))


def marked_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the words of ``texts`` with their leading boundary markers as spaces, and the word count per text."""
    prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
    spaced_texts = pc.replace_substring(
        texts.cast(pa.string()), WORD_BOUNDARY_MARKER, " "
    )
    return split_before_spaces(pc.binary_join_element_wise(prefixes, spaced_texts, ""))


def _require_separable_words(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if WORD_BOUNDARY_MARKER not in pieces or any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in pieces
    ):
        raise ValueError("the model has pieces that cross white-space markers")
    if processor.normalize(
        NORMALIZATION_PROBE
    ) != WORD_BOUNDARY_MARKER + NORMALIZATION_PROBE.replace(" ", WORD_BOUNDARY_MARKER):
        raise ValueError(
            "the model must mark the first word and leave the text otherwise as it is"
        )


def _decode_ids(ids: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    texts = (
        (
            processor.decode(np.frombuffer(row.as_py(), "<u4").tolist())
            if row.is_valid
            else None
        )
        for row in ids
    )
    return pa.array(texts, pa.string(), size=len(ids))
