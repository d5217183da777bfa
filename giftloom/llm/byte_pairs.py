"""Byte-level BPE encoding using a lookup table of the corpus's distinct words."""

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from giftloom.llm.lexicon import (
    TokenizedBlock,
    TokenizerConfig,
    map_tokenized,
    split_before_spaces,
)
from giftloom.llm.tables import select_texts


def encode(documents: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Tokenize each ``text`` without truncation, append ``eos_id`` and return ``doc_id, ids``.

    Token ids are packed as little-endian 32-bit integers. The tokenizer must start a new token at the space after a
    word, as byte-level tokenizers do. Every input row produces an output row; null or empty text encodes to just
    ``eos_id``. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    splitter = tokenizer.pre_tokenizer
    splits_words = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not splits_words
        or tokenizer.normalizer
        or any(token.rstrip or " " in token.content for token in added_tokens)
    ):
        raise ValueError(
            "the tokenizer must be byte-level, without normalisation or tokens that span words"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_words(words: list[str]) -> list[list[int]]:
        encode_word = broadcast_tokenizer.value.encode
        return [encode_word(word, add_special_tokens=False).ids for word in words]

    def to_table(block: TokenizedBlock) -> pa.Table:
        return pa.table({"doc_id": block.doc_ids, "ids": block.ids})

    config = TokenizerConfig(split_before_spaces, encode_words, after=(eos_id,))
    return map_tokenized(
        select_texts(documents), config, to_table, "doc_id long, ids binary"
    )
