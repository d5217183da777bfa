import itertools
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from giftloom.errors import InvalidInputError
from giftloom.functions.gifts import build_numbered_labels, round_score
from giftloom.models import pairs
from giftloom.models.arrays import top_k_columns
from giftloom.models.factors import FactorModel
from giftloom.models.search import ExactSearch
from giftloom.operators import offers, scoring, tiers
from giftloom.operators.sheets import clean_catalogue
from giftloom.queries import evaluation, evaluation_sql, offers_sql
from giftloom.queries.offers import (
    ab_groups,
    fill_short_lists,
    predict_gifts,
    top3_allowed,
    top50_unseen,
)
from giftloom.runtime import create_local_df
from giftloom.sources import schemas
from tests.support import (
    assert_same_rows,
    with_line_numbers,
    collect_sorted_rows,
    run_sql,
)

PICKS_SCHEMA = "account_id bigint, picks array<struct<item: string, fine_class: string, score: double>>"


def make_scored_picks(spark, scores):
    return create_local_df(
        spark,
        [(account, [("item", "X", score)]) for account, score in enumerate(scores)],
        PICKS_SCHEMA,
    )


def make_catalogue_from_classes(spark, *classes):
    return clean_catalogue(
        create_local_df(
            spark, with_line_numbers(*zip(classes, classes)), schemas.ITEM_CATALOGUE
        )
    )


@settings(deadline=None, database=None)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2),
        elements=st.sampled_from([-np.inf, 0, 1, 2]),
    ),
    st.integers(1, 9),
)
def test_top_k_columns_matches_stable_sort(scores, k):
    assert np.array_equal(
        top_k_columns(scores, k), np.argsort(-scores, axis=1, kind="stable")[:, :k]
    )


@pytest.mark.parametrize(("width", "count"), [(257, 1), (1001, 3), (20_003, 50)])
def test_top_k_columns_matches_stable_sort_on_wide_rows(width, count):
    rng = np.random.default_rng(0)
    scores = rng.integers([[1], [3], [width], [width]], size=(4, width)).astype(float)
    scores[-1, :-1] = -np.inf
    assert np.array_equal(
        top_k_columns(scores, count),
        np.argsort(-scores, axis=1, kind="stable")[:, :count],
    )


@pytest.mark.parametrize("account_count", [1, 3, 50])
def test_items_with_equal_factors_tie_exactly(account_count):
    rng = np.random.default_rng(0)
    names = [f"{i:02}" for i in range(43)]
    features = list(rng.normal(size=30))
    search = ExactSearch(
        pa.table({"item": names, "features": [features] * 43, "bias": [0.1] * 43}),
        depth=43,
    )
    columns, scores = search.search(
        rng.normal(size=(account_count, 32)), seen=np.array([], int)
    )
    assert (columns == np.arange(43)).all() and (scores == scores[:, :1]).all()


def test_batched_scores_match_single_account_scores():
    rng = np.random.default_rng(0)
    empty_seen = np.array([], int)
    names = [f"{i:02}" for i in range(43)]
    features = list(rng.normal(size=(43, 30)))
    search = ExactSearch(
        pa.table({"item": names, "features": features, "bias": rng.normal(size=43)}),
        depth=43,
    )
    accounts = rng.normal(size=(50, 32))
    unbatched_scores = [
        search.search(account[None], empty_seen)[1][0] for account in accounts
    ]
    assert np.array_equal(search.search(accounts, empty_seen)[1], unbatched_scores)


def test_class_exclusion_applies_after_top_50_limit(spark):
    items = [(f"培養{i}", [], 9.0) for i in range(50)] + [
        (name, [], 1.0) for name in "dcba"
    ]
    accounts = [(account, [], 0.0) for account in range(4)]
    model = FactorModel(
        create_local_df(
            spark, accounts, "account_id bigint, features array<double>, bias double"
        ),
        create_local_df(
            spark, items, "item string, features array<double>, bias double"
        ),
        rank=0,
    )
    cells = [
        (0, "a", 1),
        (1, "培養0", 1),
        (2, "a", 1),
        *[(2, f"培養{i}", 1) for i in range(9)],
    ]
    picks = scoring.select_allowed_picks(
        model,
        create_local_df(spark, cells, schemas.MATRIX),
        make_catalogue_from_classes(spark),
    )
    assert collect_sorted_rows(
        picks.select("account_id", "picks.item", "picks.rank_no")
    ) == [
        (1, ["a"], [50]),
        (2, ["b", "c", "d"], [42, 43, 44]),
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (top50_unseen, offers_sql.SHORTLISTS),
        (top3_allowed, offers_sql.PICKS),
        (evaluation.popularity_precision, evaluation_sql.POPULARITY_PRECISION),
        (evaluation.model_objective, evaluation_sql.OBJECTIVE_BY_VERSION),
    ],
    ids=["shortlists", "picks", "popularity", "objective"],
)
def test_query_matches_sql_when_items_exceed_broadcast_limit(
    spark, awkward, setting, monkeypatch, query, sql
):
    setting(pairs.MAX_ITEM_BYTES_KEY, 30_000)
    monkeypatch.setattr(pairs, "ACCOUNTS_PER_TILE", 70)
    assert_same_rows(query(spark, awkward.folder), run_sql(sql, awkward.folder))


def test_numbered_labels_for_all_class_combinations(spark):
    class_lists = [
        list(classes)
        for size in (1, 2, 3)
        for classes in itertools.product("ABC", repeat=size)
    ]
    df = create_local_df(
        spark, [(classes,) for classes in class_lists], "classes array<string>"
    )
    labels = {
        "".join(row[0]): row[1]
        for row in collect_sorted_rows(
            df.select("classes", build_numbered_labels(df.classes))
        )
    }
    assert labels["AAB"] == labels["ABA"] == ["A1", "A2", "B1"]
    assert labels["ABB"] == ["B1", "A1", "B2"]
    assert labels["AAA"] == ["A1", "A2", "A3"]
    assert labels["CAB"] == ["C1", "A1", "B1"]
    for classes, actual in labels.items():
        expected = [
            name + str(classes[: i + 1].count(name)) for i, name in enumerate(classes)
        ]
        assert sorted(actual) == sorted(expected)


def test_round_score_uses_decimal_half_even_rounding(spark):
    scores = spark.range(20_000).select((F.col("id") / 1000).alias("score"))
    for score, rounded in collect_sorted_rows(
        scores.select("score", round_score(scores.score))
    ):
        assert rounded == float(round(Decimal(repr(score)), 2))


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([], ""),
        ([5], "l"),
        ([1, 2, 3, 4], "llmh"),
        ([1, 2, 3, 4, 5, 6], "llmmhh"),
        ([-1, -2, 0, 9], "lllh"),
    ],
)
def test_assigns_tiers_by_score(spark, scores, expected):
    tiered = tiers.with_tiers(make_scored_picks(spark, scores)).select(
        "account_id", "pred_proba"
    )
    assert "".join(tier[0] for _, tier in collect_sorted_rows(tiered)) == expected


def test_strict_mode_rejects_duplicate_tier_edges_and_missing_gifts(spark):
    catalogue = make_catalogue_from_classes(spark, "X", "Y")
    options = offers.OfferOptions(strict=True)
    gift_map = create_local_df(
        spark,
        with_line_numbers(("X1", "01"), ("X2", "02"), ("Y1", "03")),
        schemas.GIFT_MAP,
    )
    valid_picks = make_scored_picks(spark, [1, 2, 3])
    assert offers.build_offers(
        valid_picks, catalogue, gift_map, options
    ).first().gifts_id == ["01", "02", "03"]
    with pytest.raises(InvalidInputError, match="edges"):
        offers.build_offers(
            make_scored_picks(spark, [1, 1, 1]), catalogue, gift_map, options
        )
    with pytest.raises(InvalidInputError, match="Y1"):
        offers.build_offers(
            valid_picks, catalogue, gift_map.filter("label <> 'Y1'"), options
        )


def test_fillers_are_distinct_uniform_and_deterministic(spark):
    picks = make_scored_picks(spark, [-1] * 3000)
    catalogue = make_catalogue_from_classes(spark, "X", "Y", "Z", "培養")

    def collect_slot_classes(df, seed):
        return collect_sorted_rows(
            offers.with_slots(df, catalogue, seed).select(
                "account_id", "slots.fine_class"
            )
        )

    filled = collect_slot_classes(picks, 0)
    counts = Counter(tuple(classes[1:]) for _, classes in filled)
    assert set(counts) == set(itertools.permutations("XYZ", 2))
    assert all(400 < count < 600 for count in counts.values())
    assert filled == collect_slot_classes(picks.repartition(3), 0)
    assert filled != collect_slot_classes(picks, 1)


def test_filling_slots_raises_with_too_few_allowed_classes(spark):
    with pytest.raises(PySparkException, match="too few allowed classes"):
        offers.with_slots(
            make_scored_picks(spark, [1]),
            make_catalogue_from_classes(spark, "X", "培養"),
        ).collect()


def test_fill_short_lists_preserves_picks(spark, medium):
    slots = fill_short_lists(spark, medium.folder).checkpoint()
    sql = f"SELECT account_id, slot, item, fine_class, greatest(score, 0) AS score FROM ({offers_sql.PICKS})"
    assert_same_rows(
        slots.filter("NOT is_filler").drop("is_filler"), run_sql(sql, medium.folder)
    )
    assert collect_sorted_rows(
        slots.filter("is_filler").select("item", "score").distinct()
    ) == [("隨機補商品", 0.0)]
    assert collect_sorted_rows(
        slots.groupBy("account_id").count().select("count").distinct()
    ) == [(3,)]


def test_ab_groups_are_balanced_within_tiers_and_overall(spark, medium):
    assignments = ab_groups(spark, medium.folder).checkpoint()
    sizes = "count(*) OVER (PARTITION BY pred_proba) AS tier_size"
    sql = f"SELECT account_id, pred_proba, {sizes} FROM ({offers_sql.SCORE_TIERS})"
    assert_same_rows(assignments.drop("ab_group"), run_sql(sql, medium.folder))
    sizes = Counter(collect_sorted_rows(assignments.select("pred_proba", "ab_group")))
    size_diffs = [
        sizes[tier, "B"] - sizes[tier, "A"] for tier in ("low", "medium", "high")
    ]
    assert max(map(abs, size_diffs)) <= 1 and sum(size_diffs) in (0, 1)
    assert collect_sorted_rows(
        tiers.assign_ab_groups(assignments.repartition(3), seed=0)
    ) == collect_sorted_rows(assignments)
    assert collect_sorted_rows(
        tiers.assign_ab_groups(assignments, seed=1)
    ) != collect_sorted_rows(assignments)


def test_predicted_gifts_match_picks_tiers_and_labels(spark, awkward):
    predicted = predict_gifts(spark, awkward.folder)
    assert collect_sorted_rows(predicted.select(F.size("gifts_id")).distinct()) == [
        (3,)
    ]
    sql = f"""
        SELECT account_id::VARCHAR AS account_id, CASE WHEN len(gifts_id) = 3 THEN gifts_id END AS gifts_id,
               picked_items, avg_scores, pred_proba, 'A' AS ab_group
        FROM (SELECT account_id, list(item ORDER BY slot) AS picked_items FROM ({offers_sql.PICKS}) GROUP BY ALL)
        JOIN ({offers_sql.SCORE_TIERS}) USING (account_id) JOIN ({offers_sql.GIFT_LABELS}) USING (account_id)
    """
    without_fillers = predicted.withColumn(
        "gifts_id", F.when(F.size("picked_items") == 3, F.col("gifts_id"))
    )
    assert_same_rows(without_fillers, run_sql(sql, awkward.folder))
