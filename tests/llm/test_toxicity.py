"""Toxicity classifier tests. The abusive words are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from giftloom.llm import queries, toxicity
from giftloom.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import sample_data_dir


def test_classifier_chain_has_high_precision_and_recall_on_holdout_set(spark):
    documents, labels = (
        queries.read_table(spark, sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = queries.train_toxicity_chain(documents, labels.filter("doc_id % 5 != 0"))
    holdout = documents.join(labels.filter("doc_id % 5 = 0"), "doc_id").toArrow()
    predicted_toxic = chain.predict(holdout["text"].combine_chunks())[:, -1] >= 0.5
    is_toxic = np.array(holdout["toxic"]) == 1
    assert (
        is_toxic[predicted_toxic].mean() > 0.95
        and predicted_toxic[is_toxic].mean() > 0.9
    )


def test_later_categories_train_on_out_of_fold_probabilities(spark, monkeypatch):
    rng, rows, labels = random.Random(0), [], []
    benign_words = generate_random_words(rng, 50)
    rude_words = [f"{letter}grump" for letter in "abcdefghijklmnopqrst"]
    for doc_id in range(1200):
        is_rude = doc_id % 4 == 0
        rows.append(
            (
                doc_id,
                " ".join(
                    rng.choices(benign_words, k=12)
                    + [rude_words[doc_id // 4 % 20]] * is_rude
                ),
            )
        )
        # The second category has too few labels for any single word to be predictive on its own.
        labels.append((doc_id, int(is_rude), int(is_rude) if doc_id < 160 else None))
    rows += [(None, "agrump"), rows[0], (2000, None)]
    labels += [(None, 1, 1), (0, 0, None), (2000, 0, 0), (3000, 1, 1)]
    original_fit_link = toxicity._fit_link
    fit_calls = []
    monkeypatch.setattr(
        toxicity,
        "_fit_link",
        lambda *args: fit_calls.append((*args, original_fit_link(*args)))
        or fit_calls[-1][-1],
    )
    documents = with_conflicting_columns(
        make_documents_df(spark, rows), "fold", "targets", "term"
    )
    labels = create_local_df(spark, labels, "doc_id long, rude int, toxic int")
    chain = toxicity.train_chain(documents, labels, ["rude", "toxic"])

    out_of_fold_probs = fit_calls[-1][2][:, -1]
    for presence, _, lengths, targets, _, link in fit_calls[1:-1]:
        is_held_out = np.isnan(targets)
        assert 300 < is_held_out.sum() < 500 and np.allclose(
            link.predict(presence, lengths)[is_held_out], out_of_fold_probs[is_held_out]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "a TGRUMP!",
        "so kgrumpy, cgrumps",
        " ".join(benign_words * 3000 + ["bgrump"]),
    ]
    scored = make_documents_df(spark, enumerate(texts)).withColumn(
        "p", toxicity.predict_probabilities(F.col("text"), chain)
    )
    assert [row.p.toxic > 0.5 for row in scored.orderBy("doc_id").collect()] == [
        False
    ] * len(EDGE_CASE_TEXTS) + [True] * 3


def test_chain_trained_without_labels_predicts_non_toxic(spark):
    labels = create_local_df(spark, [], "doc_id long, quality int, toxic int")
    chain = queries.train_toxicity_chain(make_documents_df(spark, []), labels)
    assert chain.predict(pa.array(["", "any words"])).max() < 0.01
