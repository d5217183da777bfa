"""Test analytics queries against hand-computed results for two small game datasets. All rows are synthetic."""

import math
from datetime import date

import pytest
from pytest import approx

from giftloom.queries import audience, evaluation, files, offers, outcomes, purchases
from tests.support import (
    at,
    day,
    event,
    login,
    with_line_numbers,
    payment,
    purchase,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def campaign(spark, tmp_path_factory):
    """Return a query runner over six offers, with logins and payments that cover boundary conditions."""
    duplicated_offer = (1, at("10-01 10:00"), ["01", "01", None], 0.5, "low", "A")
    inputs = write_tables(
        spark,
        tmp_path_factory.mktemp("campaign"),
        players=[
            (1, at("01-01")),
            (1, at("10-01")),
            (2, at("09-24 23:00")),
            (3, at("09-25")),
            (4, None),
        ],
        offer_log=[
            duplicated_offer,
            duplicated_offer,
            (1, at("10-10 10:00"), ["empty"], None, None, "B"),
            (2, at("10-01 10:00"), ["01"], 0.5, "low", "B"),
            (2, at("10-08 10:00"), ["02"], 0.5, "high", "A"),
            (3, at("10-01 10:00"), ["02"], 0.5, "high", "A"),
            (4, at("10-23 10:00"), [], 0.5, "Low", "A"),
        ],
        game_events=[
            login(1, "10-01 10:00"),
            *[login(1, "10-02", filed="10-20")] * 2,
            login(2, "10-01 10:00:01"),
            login(2, "10-23 23:59"),
            event("Login", 3, "10-02"),
            login(4, "10-24"),
            login(None, "10-01", filed="09-30"),
            payment(1, "10-08 10:00"),
            payment(2, "10-01 10:00"),
            payment(2, "10-15 10:00:01"),
            payment(3, "10-02", filed="07-31"),
            purchase(1, "a", time="10-08 10:00"),
            purchase(2, "a", time="10-01 10:00"),
            purchase(2, "a", time="10-02"),
            purchase(3, "b*0", time="10-02"),
        ],
        item_catalogue=with_line_numbers(
            ("shop_a", "X"), ("shop_b", "Y"), ("shop_c", "Z")
        ),
        gift_map=with_line_numbers(
            ("X1", "01"), ("X2", "01"), ("Y3", "01"), ("Y1", "02"), ("Z4", "02")
        ),
        cooldown_ledger=[(1, None), (2, day("10-23")), (4, day("10-25")), (5, None)],
    )
    return lambda query: collect_sorted_rows(query(spark, inputs.folder))


def test_claims_require_login_strictly_after_offer(campaign):
    assert campaign(outcomes.offer_claims) == [
        (1, at("10-01 10:00"), at("10-02"), 1, day("10-10")),
        (1, at("10-10 10:00"), None, None, None),
        (2, at("10-01 10:00"), at("10-01 10:00:01"), 0, day("10-09")),
        (2, at("10-08 10:00"), at("10-23 23:59"), 15, day("10-31")),
        (3, at("10-01 10:00"), None, None, None),
        (4, at("10-23 10:00"), at("10-24"), 1, day("11-01")),
    ]


def test_seven_day_conversion_window_includes_upper_bound(campaign):
    expected_conversions = [
        ("01", "low", 2, 1, 0.5),
        ("02", "high", 2, 1, 0.5),
        ("empty", "unknown", 1, 0, 0.0),
    ]
    assert campaign(outcomes.gift_conversion) == expected_conversions
    assert campaign(outcomes.offer_funnel) == [
        (day("10-01"), 3, 2, 0.5, 2),
        (day("10-08"), 1, 1, 15.0, 0),
        (day("10-10"), 1, 0, None, 0),
        (day("10-23"), 1, 1, 1.0, 0),
    ]
    expected_cohorts = [
        (date(2019, 12, 30), 1, 1, 1, 281.0),
        (day("09-21"), 2, 1, 0, 7.0),
    ]
    assert campaign(outcomes.first_payment_cohorts) == expected_cohorts


def test_offered_class_uptake_counts_only_first_purchases(campaign):
    assert campaign(outcomes.offered_class_uptake) == [
        ("X", 2, 1, 0.5),
        ("Y", 4, 0, 0.0),
    ]


def test_ab_result_assigns_account_to_group_of_first_offer(campaign):
    assert campaign(outcomes.ab_test_result) == [
        ("all", 2, 2, 1, 0, 1.0, approx(math.sqrt(3))),
        ("high", 1, 1, 0, 0, None, None),
        ("low", 1, 1, 1, 0, 1.0, approx(math.sqrt(2))),
        ("medium", 0, 0, 0, 0, None, None),
    ]


def test_rule_audit_allows_first_day_after_cooldown_and_seventh_day_of_tenure(campaign):
    assert campaign(outcomes.offer_rule_audit) == [
        (1, at("10-10 10:00"), True, False, False),
        (2, at("10-01 10:00"), True, False, False),
        (2, at("10-08 10:00"), True, False, True),
        (3, at("10-01 10:00"), False, True, False),
        (4, at("10-23 10:00"), False, True, False),
    ]


def test_daily_audience_and_event_log_quality_metrics(campaign):
    assert campaign(audience.daily_audience) == [
        (day("10-01"), 2, 2, 2, 1),
        (day("10-02"), 2, 1, 1, 1),
        (day("10-23"), 1, 1, 1, 0),
        (day("10-24"), 1, 1, 0, 0),
    ]
    assert [row for row in campaign(files.event_log_quality) if row[1] == "login"][
        :3
    ] == [
        (day("09-30"), "login", 1, 1, 0, 0, 1, 0, 0),
        (day("10-01"), "login", 2, 0, 0, 0, 0, 0, 1),
        (day("10-20"), "login", 2, 0, 1, 2, 0, 18, 2),
    ]


def test_reconciles_cooldown_ledger_with_offers_and_logins(campaign):
    assert campaign(audience.ledger_reconcile) == [
        (1, None, None, "match"),
        (2, None, day("10-23"), "extra"),
        (3, None, None, "missing"),
        (4, day("10-24"), day("10-25"), "differs"),
        (5, None, None, "extra"),
    ]
    expected_unclaimed = [
        (1, at("10-10 10:00"), at("10-02"), 30, False),
        (5, None, None, None, True),
    ]
    assert campaign(audience.unclaimed_entries) == expected_unclaimed


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a query runner over four buyers of five catalogue items.

    The newer model ranks d, c and b highest for account 1 and lowest for account 2.
    """
    baskets_by_date = {
        "09-01": {1: "a", 2: "ab", 3: "bcde", 4: "a"},
        "10-18": {1: "abdz", 2: "e", 4: "e"},
    }
    purchase_events = [
        purchase(account, None, route=item, time=time)
        for time, items_by_account in baskets_by_date.items()
        for account, items in items_by_account.items()
        for item in items
    ]
    item_weights = {"a": 1, "b": 2, "c": 3, "d": 4, "e": -1, "old": 0}
    precisions = [
        (1, 1, 0.1),
        (1, 3, 0.2),
        (1, 2, 0.2),
        (1, 2, 0.2),
        (1, 4, math.inf),
        (2, 1, 0.0),
        (3, 1, math.nan),
    ]
    inputs = write_tables(
        spark,
        tmp_path_factory.mktemp("shop"),
        game_events=[
            *purchase_events,
            payment(4, "08-01"),
            *[login(account, "10-31 10:00") for account in range(1, 8)],
        ],
        players=[
            *[(account, at("10-24 23:00")) for account in range(1, 6)],
            (6, at("10-25")),
            (7, None),
        ],
        cooldown_ledger=[(1, day("10-24")), (2, day("10-25"))],
        item_catalogue=with_line_numbers(
            ("a", "X"),
            ("b", "X"),
            ("c", "Y"),
            ("d", "培養"),
            ("e", "Y"),
            ("unsold", "Y"),
        ),
        gift_map=with_line_numbers(("X1", "01"), ("Y1", "02")),
        score_requests=[(1,), (3,), (3,), (99,), (None,)],
        player_factors=[
            (1, 1, [0], 0),
            (9, 1, [0], 0),
            (1, 2, [1], 0),
            (2, 2, [-1], 0),
        ],
        item_factors=[
            *[(item, 1, [0], 0) for item in "abc"],
            *[(item, 2, [x], 0) for item, x in item_weights.items()],
        ],
        tuning_trials=[
            (run, trial, 10 * trial, 0.1, 1.0, 30, precision)
            for run, trial, precision in precisions
        ],
        model_versions=[(1, "gift_ranker", "1", "None", at("09-01"))],
    )
    return lambda query: collect_sorted_rows(query(spark, inputs.folder))


def test_precision_counts_only_newly_purchased_known_items(shop):
    assert shop(evaluation.backtest_precision) == [(1, 1, 1, 2, 0.5), (2, 2, 3, 3, 1.0)]
    assert shop(evaluation.popularity_precision) == [(3, 3, 4, 0.75)]


def test_precision_by_tier_excludes_non_offerable_targets(shop):
    assert shop(evaluation.precision_by_tier) == [
        ("high", 1, 1, 1, 1.0),
        ("low", 1, 1, 1, 1.0),
    ]


def test_model_objective_across_multiple_version_batches(shop, monkeypatch):
    monkeypatch.setattr(evaluation, "VERSIONS_PER_GROUP", 1)
    assert shop(evaluation.model_objective) == [
        approx((1, 3, -5 * math.log(2), 0.0, -5 * math.log(2))),
        approx((2, 10, -16.1955376, 1.65, -17.8455376)),
    ]


def test_model_coverage_recommendation_changes_and_item_exposure(shop):
    assert shop(evaluation.model_coverage) == [
        (1, "account", 1, 1, 3, 9),
        (1, "item", 3, 0, 2, 5),
        (2, "account", 2, 0, 2, 6),
        (2, "item", 5, 1, 0, 0),
    ]
    expected_changes = [
        (1, ["c"], ["c", "old", "e"], 1, True),
        (2, [], ["old", "c"], 0, False),
    ]
    assert shop(evaluation.version_pick_changes) == expected_changes
    assert shop(evaluation.item_exposure) == [
        ("a", "X", 3, 0, 0, 0, None),
        ("b", "X", 3, 0, 0, 0, None),
        ("c", "Y", 1, 2, 2, 1, 1.5),
        ("d", "培養", 2, 1, 0, 0, None),
        ("e", "Y", 3, 1, 1, 0, 0.0),
        ("old", "old", 0, 2, 2, 1, 0.0),
    ]


def test_best_trial_is_earliest_with_highest_finite_precision(shop):
    assert shop(evaluation.best_trials) == [
        (1, "gift_ranker", 2, 20, 0.1, 1.0, 30, 0.2, 3, 2),
        (2, None, 1, 10, 0.1, 1.0, 30, 0.0, 1, 1),
    ]


def test_purchase_metrics_for_catalogued_uncatalogued_and_unsold_items(shop):
    assert shop(purchases.item_purchase_ranking) == [
        ("a", "X", 4, 4, 3, day("10-18"), 1),
        ("b", "X", 3, 3, 3, day("10-18"), 2),
        ("c", "Y", 1, 1, 1, day("09-01"), 5),
        ("d", "培養", 2, 2, 2, day("10-18"), 4),
        ("e", "Y", 3, 3, 3, day("10-18"), 3),
        ("unsold", "Y", 0, 0, 0, None, 7),
        ("z", None, 1, 1, 1, day("10-18"), 6),
    ]
    assert shop(purchases.catalogue_coverage) == [
        (day("08-31"), 8, 8, 4, 4, 1.0),
        (day("10-12"), 6, 5, 3, 3, 5 / 6),
    ]


def test_gift_map_gaps_flags_unmapped_labels(shop):
    assert shop(offers.gift_map_gaps) == [
        ("X1", "01", False, 0),
        ("X2", None, True, 0),
        ("X3", None, True, 0),
        ("Y1", "02", False, 2),
        ("Y2", None, True, 1),
        ("Y3", None, True, 0),
        ("old1", None, True, 2),
    ]


def test_fallback_recommends_popular_unpurchased_items(shop):
    expected_recommendations = [
        (3, 1, "a", "X", 3),
        (99, 1, "a", "X", 3),
        (99, 2, "b", "X", 3),
        (99, 3, "e", "Y", 3),
    ]
    assert shop(offers.popular_fallback) == expected_recommendations


def test_eligibility_returns_first_matching_reason_per_player(shop):
    expected_reasons = [
        "offered",
        "cooling_down",
        "no_factors",
        "payer",
        "no_history",
        "too_new",
        "unregistered",
    ]
    assert shop(offers.eligibility_reasons) == list(
        enumerate(expected_reasons, start=1)
    )
