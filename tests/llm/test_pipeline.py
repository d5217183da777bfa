"""Corpus pipeline tests. The documents, and the abusive word in some of them, are synthetic test data."""

import random

import pytest

import corpus_pipeline
from giftloom.llm import queries
from giftloom.llm.tables import stored
from giftloom.runtime import create_local_df
from tests.llm.support import generate_random_words, with_conflicting_columns
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_corpus(spark, output_dir, texts, labels):
    rows = [
        (doc_id, text, None, "made up", None if text is None else len(text))
        for doc_id, text in texts
    ]
    documents = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA),
        "toxic",
        "given",
        "kept",
        "n_removed",
        "a.b",
    )
    documents.write.parquet(str(output_dir / "documents.parquet"))
    create_local_df(spark, labels, LABELS_SCHEMA).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(0)
    lines = [" ".join(generate_random_words(rng, 60)) for _ in range(110)]
    texts = [
        (doc_id, lines[doc_id] + " you grumpwit" * (doc_id < 20))
        for doc_id in range(100)
    ]
    passage = "\n".join(lines[100:103])
    texts += [
        (100, f"{lines[103]} Grumpwit, you"),
        (101, passage),
        (102, passage),
        (103, f"{lines[104]}\n{passage}"),
    ]
    texts += [
        (104, f"{lines[104]} more"),
        (105, None),
        (106, ""),
        (None, "no id"),
        *[(107, "twice")] * 2,
    ]
    texts.append((108, " ".join(generate_random_words(rng, 20_000))))
    labels = [(doc_id, 1, int(doc_id < 20)) for doc_id in range(100)] + [
        (None, None, None),
        (105, None, 0),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


def test_each_stage_removes_expected_rows_and_preserves_edge_cases_and_extra_columns(
    spark, corpus
):
    docs = original = queries.read_table(spark, corpus, "documents")
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, stored(stage(spark, docs, corpus), name)
        assert docs.dtypes == original.dtypes
        removed_by_stage[name] = {row.doc_id for row in stage_input.collect()} - {
            row.doc_id for row in docs.collect()
        }
    assert removed_by_stage == {
        "toxicity": {*range(20), 100},
        "line_dedup": {102},
        "near_dedup": {104},
    }
    assert (
        stage_input.filter("doc_id = 107").count(),
        docs.filter("doc_id = 107").count(),
    ) == (2, 1)
    for row in docs.collect():
        assert row.n_chars == (None if row.text is None else len(row.text)) and set(
            row[5:]
        ) == {"extra"}

    first_pieces = corpus_pipeline.pack_sequences(spark, docs, corpus).filter(
        "piece = 0"
    )
    assert collect_sorted_rows(first_pieces.select("doc_id")) == collect_sorted_rows(
        docs.select("doc_id")
    )


def test_toxicity_query_classifies_every_row(spark, corpus):
    predictions = queries.toxic_documents(spark, corpus).collect()
    assert len(predictions) == 111 and {
        row.doc_id for row in predictions if row.toxic
    } == {*range(20), 100}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
