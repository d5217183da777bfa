import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from giftloom.llm import lexicon, queries, sentence_pieces
from giftloom.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_final_plan,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_data_dir


@pytest.fixture(scope="module")
def model_path():
    return queries.resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    processor = SentencePieceProcessor(model_file=model_path)

    def round_trip(text):
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        return np.array(ids, "<u4").tobytes(), processor.decode(ids)

    return round_trip


def test_round_trip_matches_sentencepiece_for_edge_case_and_long_texts(
    spark, model_path, library, monkeypatch
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(" \n\r▁\u00a0aé.中", k=rng.randint(1, 40)))
        for _ in range(500)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                " ".join(generate_random_words(rng, 50_000)),
            ]
        )
    )
    rows += [(None, "no id"), (5, "one"), (5, "the same id")]
    monkeypatch.setattr(lexicon, "BLOCK_BYTES", 2000)
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "ids", "block", "counted"
    ).repartition(3)
    actual = collect_sorted_rows(
        sentence_pieces.encode(documents, model_path, round_trip=True)
    )
    assert Counter(actual) == Counter((doc_id, *library(text)) for doc_id, text in rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_corpus_without_words(spark, model_path, library, rows):
    actual = collect_sorted_rows(
        sentence_pieces.encode(make_documents_df(spark, rows), model_path)
    )
    assert actual == [(doc_id, library("")[0]) for doc_id, _ in rows]


def test_decodes_stored_token_ids(spark, model_path, library):
    rows = [(1, library("Grüße 👋\n")[0]), (2, None), (3, b"")]
    encoded = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, ids binary"), "decoded"
    )
    decoded = sentence_pieces.decode(encoded, model_path).drop("ids")
    assert collect_sorted_rows(decoded) == [(1, "Grüße 👋\n"), (2, None), (3, "")]


def test_scans_corpus_once_and_segments_each_distinct_word_once(spark):
    num_segmented = spark.sparkContext.accumulator(0)

    def segment(words):
        num_segmented.add(len(words))
        return [[len(word)] for word in words]

    def compute_block_stats(block):
        return pa.table(
            {"vocabulary": [block.vocabulary], "most": [int(block.counts.max())]}
        )

    documents = make_documents_df(
        spark, [(doc_id, f"the same words and {doc_id % 10}") for doc_id in range(200)]
    )
    config = lexicon.TokenizerConfig(sentence_pieces.marked_words, segment)
    block_stats = lexicon.map_tokenized(
        documents,
        config,
        compute_block_stats,
        "vocabulary long, most long",
        counted=True,
    )
    assert "ReusedExchange" in get_final_plan(block_stats)
    assert num_segmented.value == 14
    vocab_sizes, max_counts = zip(*collect_sorted_rows(block_stats))
    assert len(max_counts) > 1 and set(max_counts) == {200} and sum(vocab_sizes) == 14


@pytest.mark.parametrize("fault", ["crossing piece", "normalisation"])
def test_rejects_model_that_cannot_tokenize_words_independently(
    spark, model_path, tmp_path, fault
):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(
        SentencePieceProcessor(model_file=model_path).serialized_model_proto()
    )
    if fault == "crossing piece":
        model.pieces[5000].piece = "▁of▁the"
    else:
        model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "changed.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        sentence_pieces.encode(
            make_documents_df(spark, []), str(tmp_path / "changed.model")
        )


def test_query_returns_digests_for_every_document(spark, library):
    expected = []
    for row in queries.read_table(
        spark, sample_data_dir("sf0.01"), "documents"
    ).collect():
        ids, text = library(row.text)
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        expected.append((row.doc_id, len(ids) // 4, *digests))
    assert collect_sorted_rows(
        queries.piece_round_trip(spark, sample_data_dir("sf0.01"))
    ) == sorted(expected)
