"""Check that each approximation stays within its error bound of the exact result."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from giftloom.models import pairs
from giftloom.models.search import ClusteredSearch, Clusters, ExactSearch
from giftloom.operators import scoring, sketches
from giftloom.plans.purchases import rated_matrix
from giftloom.queries import approximate
from giftloom.queries.audience_sql import LOGINS, PAYERS
from giftloom.queries.offers_sql import MEAN_SCORES, PAIR_SCORES, SHORTLISTS
from giftloom.queries.purchases_sql import ITEM_RANKING, MATRIX
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def recall_against_exact(approx, exact):
    assert (
        approx.groupby("account_id").size().equals(exact.groupby("account_id").size())
    )
    assert not approx.duplicated(["account_id", "item"]).any()
    min_scores = exact.groupby("account_id").score.min()
    return (approx.score >= approx.account_id.map(min_scores) - 1e-12).mean()


def test_approx_top50_unseen_meets_recall_target(spark, tables):
    approx = approximate.approx_top50_unseen(spark, tables.folder).toPandas()
    assert (
        recall_against_exact(approx, run_sql(SHORTLISTS, tables.folder).to_pandas())
        >= 0.9
    )
    unseen_sql = f"SELECT * FROM ({PAIR_SCORES}) ANTI JOIN ({MATRIX}) USING (account_id, item) WHERE model_version = 12"
    assert len(approx.merge(run_sql(unseen_sql, tables.folder).to_pandas())) == len(
        approx
    )
    ranked = approx.sort_values(
        ["account_id", "score", "item"], ascending=[True, False, True]
    )
    assert (ranked.groupby("account_id").cumcount() + 1 == ranked.rank_no).all()


def test_approx_top50_is_unchanged_when_accounts_are_shuffled_to_clusters(
    spark, small, setting, monkeypatch
):
    monkeypatch.setattr(scoring, "CLUSTER_SAMPLE", 200)
    expected = approximate.approx_top50_unseen(spark, small.folder).toArrow()
    setting(pairs.MAX_ITEM_BYTES_KEY, 8000)
    monkeypatch.setattr(pairs, "ACCOUNTS_PER_TILE", 60)
    assert_same_rows(approximate.approx_top50_unseen(spark, small.folder), expected)


def test_search_effort_trades_scored_pairs_for_recall():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 10))[rng.integers(40, size=5000)] + rng.normal(
        0, 0.5, (5000, 10)
    )
    names = [f"{i:04}" for i in range(5000)]
    items = pa.table(
        {"item": names, "features": list(features), "bias": rng.random(5000)}
    )
    account_vectors = np.c_[rng.normal(size=(200, 11)), np.ones(200)]
    seen_pairs = rng.integers(200 * 5000, size=100_000)
    exact, _ = ExactSearch(items, 10).search(account_vectors, seen_pairs)
    efforts = scoring.DEFAULT_SEARCH_EFFORT, 3.0
    default_search, high_effort_search = (
        ClusteredSearch(items, 10, Clusters(items, 5000, effort)) for effort in efforts
    )
    assert np.array_equal(
        high_effort_search.search(account_vectors, seen_pairs)[0], exact
    )
    assert (
        np.mean(
            [
                np.isin(*top_k_lists).mean()
                for top_k_lists in zip(
                    default_search.search(account_vectors, seen_pairs)[0], exact
                )
            ]
        )
        >= 0.9
    )
    assert default_search.scored_pairs < min(
        high_effort_search.scored_pairs, 0.2 * 200 * 5000
    )


def test_approx_tier_boundaries_are_within_quantile_error(spark, tables):
    approx = approximate.approx_score_tiers(spark, tables.folder).toPandas()
    exact = run_sql(
        f"SELECT account_id, mean_score FROM ({MEAN_SCORES})", tables.folder
    )
    assert sorted(zip(approx.account_id, approx.mean_score)) == collect_sorted_rows(
        exact
    )
    ((low, high),) = set(zip(approx.low_edge, approx.high_edge))
    for quantile, boundary in [(1 / 3, low), (2 / 3, high)]:
        assert (approx.mean_score < boundary).mean() <= quantile + 0.01
        assert (approx.mean_score <= boundary).mean() >= quantile - 0.01
    expected = np.select(
        [approx.mean_score <= low, approx.mean_score <= high], ["low", "medium"], "high"
    )
    assert (approx.pred_proba == expected).all()


def test_approx_active_counts_are_within_tolerance(spark, awkward):
    rolling_counts_sql = ", ".join(
        f"count(DISTINCT account_id) FILTER (day - event_time::DATE < {days})"
        for days in (1, 7, 30)
    )
    sql = f"""
        SELECT day, count(*) FILTER (day = event_time::DATE), {rolling_counts_sql}
        FROM (SELECT DISTINCT event_time::DATE AS day FROM ({LOGINS})) JOIN ({LOGINS}) ON event_time::DATE <= day
        GROUP BY day
    """
    approx_rows = collect_sorted_rows(
        approximate.approx_active_counts(spark, awkward.folder)
    )
    for estimated, exact in zip(
        approx_rows, collect_sorted_rows(run_sql(sql, awkward.folder)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "id % 400000 AS account_id",
        "timestamp_ntz '2020-09-01 00:00:00' + make_dt_interval(int(id / 300000)) AS event_time",
        "'login' AS part_event",
    )
    daily_sketches_df = sketches.build_daily_sketches(events_df).checkpoint()
    assert daily_sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 140_000
    latest_row = (
        sketches.estimate_rolling_active_accounts(daily_sketches_df)
        .orderBy(F.desc("login_date"))
        .first()
    )
    assert (latest_row.active_1d, latest_row.active_7d) == pytest.approx(
        (300_000, 400_000), rel=0.05
    )


def test_payer_screen_has_no_false_negatives(spark, tables):
    payer_flags = dict(
        collect_sorted_rows(approximate.approx_payer_screen(spark, tables.folder))
    )
    payers = set(run_sql(PAYERS, tables.folder)["account_id"].to_pylist())
    assert payer_flags.keys() == set(
        run_sql(LOGINS, tables.folder)["account_id"].to_pylist()
    )
    assert all(payer_flags[account_id] for account_id in payer_flags.keys() & payers)
    assert (
        np.mean([payer_flags[account_id] for account_id in payer_flags.keys() - payers])
        <= 0.01
    )


@pytest.mark.parametrize("members", [0, 3, 50_000])
def test_bloom_filter_is_sized_for_member_count(spark, members):
    accounts_df = spark.range(200_000).toDF("account_id")
    bloom_filter = sketches.build_bloom_filter(
        accounts_df.where(F.col("account_id") < members)
    )
    positives_df = sketches.with_bloom_membership(
        accounts_df, bloom_filter, "passes"
    ).where("passes")
    assert positives_df.where(F.col("account_id") < members).count() == members
    assert positives_df.count() - members <= 0.01 * (200_000 - members)


def test_approx_frequent_items_are_within_error_bounds(spark, tables):
    frequent_items = {
        item: rest
        for item, *rest in collect_sorted_rows(
            approximate.approx_frequent_items(spark, tables.folder)
        )
    }
    exact = run_sql(ITEM_RANKING, tables.folder).to_pandas().set_index("item")
    total = exact.entries.sum()
    assert set(exact.index[exact.entries >= 0.004 * total]) <= frequent_items.keys()
    for item, (estimate, in_catalogue) in frequent_items.items():
        assert exact.entries[item] >= 0.002 * total
        assert abs(estimate - exact.entries[item]) <= 0.001 * total
        assert in_catalogue == (exact.fine_class[item] is not None)


def test_finds_frequent_items_when_long_tail_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 250 = 0 THEN 'often' WHEN id % 550 = 1 THEN 'seldom' ELSE string(id) END AS item"
    catalogue_df = spark.sql("SELECT 'other' AS item, 'X' AS fine_class")
    ((name, estimate, in_catalogue),) = collect_sorted_rows(
        sketches.find_frequent_items(
            spark.range(1_000_000).selectExpr(item_expr), catalogue_df
        )
    )
    assert (name, in_catalogue) == ("often", False)
    assert abs(estimate - 4000) <= 1000
