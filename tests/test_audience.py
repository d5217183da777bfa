import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from giftloom.operators import audience, cycles, ledger
from giftloom.operators.ordering import add_row_index, index_distinct_values
from giftloom.operators.timeline import asof_join_forward, asof_join_backward
from giftloom.runtime import MAX_BROADCAST_KEYS, create_local_df
from giftloom.sources import schemas
from tests.support import (
    AS_OF,
    at,
    day,
    event,
    make_events_df,
    login,
    payment,
    collect_sorted_rows,
)

TIMES_SCHEMA = "account_id bigint, time timestamp_ntz"


def make_tenured_players(spark, count):
    return create_local_df(
        spark,
        [(account_id, at("01-01")) for account_id in range(count)],
        schemas.PLAYERS,
    )


def test_activity_window_bounds_are_inclusive(spark):
    events_df = make_events_df(
        spark,
        login(0, "10-31 09:59:59.999999"),
        login(1, "10-31 10:00", filed="12-01"),
        login(2, "11-01 10:00"),
        login(3, "11-01 10:00:00.000001"),
        event("Login", 4, "11-01 09:00"),
    )
    active_df = audience.get_active_players(
        events_df, make_tenured_players(spark, 5), AS_OF
    ).drop("tenure_days")
    assert collect_sorted_rows(active_df) == [(1, day("10-31")), (2, day("11-01"))]


def test_tenure_counts_calendar_days_to_earliest_login(spark):
    players_df = create_local_df(
        spark, [(1, at("10-25 23:00")), (1, None), (2, at("10-25"))], schemas.PLAYERS
    )
    events_df = make_events_df(
        spark, login(1, "11-01 01:00"), login(2, "10-31 23:00"), login(2, "11-01 01:00")
    )
    assert collect_sorted_rows(
        audience.get_active_players(events_df, players_df, AS_OF)
    ) == [(1, day("11-01"), 7)]


def test_payers_are_excluded_by_payment_partition_date(spark):
    events_df = make_events_df(
        spark,
        *[login(account_id, "11-01 09:00") for account_id in range(4)],
        payment(None, "09-01"),
        payment(1, "07-01", filed="08-01"),
        payment(2, "09-01", filed="07-31"),
    )
    cooldown_df = create_local_df(spark, [(3, None)], schemas.LEDGER)
    candidates_df = audience.candidates(
        audience.summarize_activity(events_df, AS_OF),
        make_tenured_players(spark, 4),
        cooldown_df,
    )
    assert collect_sorted_rows(candidates_df.select("account_id")) == [(0,), (2,)]


def test_refresh_expires_entries_before_setting_claim_dates(spark):
    ledger_df = create_local_df(
        spark,
        [(1, None), (2, None), (3, day("10-25")), (4, day("10-24"))],
        schemas.LEDGER,
    )
    logins = [(account_id, day("11-01")) for account_id in (1, 3, 4, 5)]
    active_df = create_local_df(spark, logins, "account_id bigint, login_date date")
    refreshed_df = ledger.refresh(ledger_df, active_df, AS_OF)
    assert collect_sorted_rows(refreshed_df) == [
        (1, day("11-01"), "stamped"),
        (2, None, "waiting"),
        (3, day("10-25"), "cooling"),
    ]
    assert collect_sorted_rows(
        ledger.refresh(refreshed_df, active_df, AS_OF).drop("status")
    ) == collect_sorted_rows(refreshed_df.drop("status"))


def test_login_after_payment_claims_pending_offer_but_triggers_no_new_offer(spark):
    login_times = [
        "09-01 08:00",
        "09-01 09:00",
        "09-01 10:00",
        "09-08 23:00",
        "09-09 01:00",
        "09-12",
        "09-30",
    ]
    logins_df = create_local_df(
        spark,
        [(0, list(map(at, login_times)))],
        "account_id bigint, logins array<timestamp_ntz>",
    )
    accounts_df = logins_df.withColumn(
        "first_paid", F.lit("2020-09-10").cast("timestamp_ntz")
    )
    assert collect_sorted_rows(
        cycles.explode_offers(
            cycles.with_offers_at_login(accounts_df, make_tenured_players(spark, 1))
        )
    ) == [
        (0, 1, at("09-01 08:00"), at("09-01 09:00")),
        (0, 2, at("09-09 01:00"), at("09-12")),
    ]


@pytest.mark.parametrize(("seconds", "max_keys"), [(600, 1000), (7, 1000), (7, 0)])
def test_asof_joins_match_brute_force_search(spark, setting, seconds, max_keys):
    setting(MAX_BROADCAST_KEYS, max_keys)
    rng = random.Random(1)
    left_rows, right_rows = (
        [
            (
                rng.choice([0, 0, 0, 1, 2, 3]),
                AS_OF + timedelta(0, seconds * rng.randrange(300)),
            )
            for _ in range(count)
        ]
        for count in (400, 300)
    )
    dfs = create_local_df(spark, left_rows, TIMES_SCHEMA), create_local_df(
        spark, right_rows, TIMES_SCHEMA
    )
    right_times = {
        account_id: [ts for right_id, ts in right_rows if right_id == account_id]
        for account_id in range(4)
    }
    expected_forward = {
        (a, t, min((ts for ts in right_times[a] if ts > t), default=None))
        for a, t in left_rows
    }
    expected_backward = {
        (a, t, max((ts for ts in right_times[a] if ts < t), default=None))
        for a, t in left_rows
    }
    assert collect_sorted_rows(asof_join_forward(*dfs, "found")) == sorted(
        expected_forward
    )
    assert collect_sorted_rows(asof_join_backward(*dfs, "found")) == sorted(
        expected_backward
    )


def test_row_index_is_contiguous_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    indexed_df, row_count = add_row_index(
        spark.range(1000).repartition(5), "place", F.col("id") % 3, F.desc("id")
    )
    assert indexed_df.rdd.getNumPartitions() > 1
    assert row_count == 1000
    expected = sorted(range(1000), key=lambda i: (i % 3, -i))
    assert collect_sorted_rows(indexed_df.select("place", "id")) == list(
        enumerate(expected)
    )
    assert collect_sorted_rows(indexed_df.filter("id = 500").select("place")) == [
        (expected.index(500),)
    ]


@pytest.mark.parametrize("max_local", [2, 100])
def test_distinct_values_are_indexed_in_code_point_order(spark, max_local):
    names = ["🌟", "￥", "b", "B", " b", "b"]
    df = create_local_df(spark, [(name,) for name in names], "item string")
    indexed_df, distinct_count = index_distinct_values(df, "item", "number", max_local)
    assert (
        collect_sorted_rows(indexed_df.select("number", "item")),
        distinct_count,
    ) == (list(enumerate(sorted(set(names)))), 5)
