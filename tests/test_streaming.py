import os
import time
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from giftloom.operators.sheets import clean_catalogue
from giftloom.runtime import create_local_df
from giftloom.sources import schemas
from giftloom.sources.folders import Folder
from giftloom.sources.inputs import Inputs
from giftloom.sources.stored import CommitLog
from giftloom.streaming.activity import RollingActiveCounts
from giftloom.streaming.audience import LiveCandidates, LiveLedger, LivePayers
from giftloom.streaming.feeds import backfill, read_feed
from giftloom.streaming.job import STATE_PARTITIONS
from giftloom.streaming.landing import EventLanding, build_minute_range_filter
from giftloom.streaming.offers import OfferPayments, OfferTriggers
from giftloom.streaming.purchases import LiveMatrix
from tests.support import (
    AS_OF,
    at,
    day,
    login,
    payment,
    purchase,
    collect_sorted_rows,
    write_tables,
)


class Feed:
    """File source for streaming tests. Each file's mtime is 30 days before the previous one's, to mimic a restore."""

    def __init__(self, spark, path: Path, schema: str):
        path.mkdir()
        self.spark = spark
        self.path = path
        self.schema = schema

    def after(self, *rows):
        """Write ``rows`` to a new source file and return the streaming DataFrame."""
        file = self.path / f"{uuid.uuid4()}.parquet"
        age_seconds = len(os.listdir(self.path)) * 30 * 86_400
        pq.write_table(create_local_df(self.spark, rows, self.schema).toArrow(), file)
        os.utime(file, (time.time() - age_seconds,) * 2)
        return read_feed(Folder(self.spark, str(self.path)), self.schema)


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "events", schemas.GAME_EVENTS)


@pytest.fixture
def players(spark):
    return create_local_df(
        spark, [(1, at("01-01")), (2, at("01-01")), (3, at("10-25"))], schemas.PLAYERS
    )


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job right after its next table commit, before Spark marks the batch complete."""
    original_commit = CommitLog.commit

    def commit_and_fail(self, draft, tag):
        original_commit(self, draft, tag)
        raise OSError("the job was killed")

    def run(job, stream):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CommitLog, "commit", commit_and_fail)
            job.catch_up(stream)

    return run


def test_landing_deduplicates_across_batches_and_restarts(folder, feed, crash):
    job = EventLanding(folder)
    events = [login(1, "09-01"), login(None, "09-01"), purchase(1, None)]
    crash(job, feed.after(*events, *events))
    result = job.catch_up(
        feed.after(*events, purchase(1, ""), login(1, "07-01", filed="09-01"))
    )
    assert collect_sorted_rows(result.select("part_event", "landed", "guests")) == [
        ("diamond_consume", 2, 0),
        ("login", 2, 1),
    ]


def test_small_batch_scans_only_matching_time_ranges_of_landed_partition(folder, feed):
    job = EventLanding(folder)
    for hour in ("01", "02", "03"):
        job.catch_up(
            feed.after(
                *[
                    login(account, f"09-01 {hour}:{account % 60:02}")
                    for account in range(300)
                ]
            )
        )
    landed_df = job.landed.read([day("09-01")])
    filtered_df = landed_df.filter(
        build_minute_range_filter(
            landed_df.filter("hour(event_time) != 2 AND account_id = 5")
        )
    )
    assert len(filtered_df.collect()) == 10
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 600


def test_state_store_uses_rocksdb_and_configured_partition_count(
    spark, folder, feed, setting
):
    setting(STATE_PARTITIONS, 3)
    query = LivePayers(folder).start(feed.after(payment(1, "09-01")))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 3 and "rocksdbPutCount" in state.customMetrics
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_replayed_batch_is_not_double_counted(spark, folder, feed, crash):
    job = LiveMatrix(
        folder,
        clean_catalogue(
            create_local_df(spark, [(1, "shop_A", "X")], schemas.ITEM_CATALOGUE)
        ),
    )
    stream = feed.after(purchase(1, "A*-1\tA*x"))
    crash(job, stream)
    crash(job, stream)
    assert collect_sorted_rows(
        job.catch_up(feed.after(purchase(1, "A*2"), purchase(1, "A*2")))
    ) == [(1, "shop_A", 3)]
    assert collect_sorted_rows(job.rejected.read().select("entry")) == [("A*x",)]


def test_late_payment_updates_first_payment_time_after_crash(folder, feed, crash):
    job = LivePayers(folder)
    crash(job, feed.after(payment(1, "09-10"), payment(2, "09-10")))
    assert collect_sorted_rows(
        job.catch_up(feed.after(payment(1, "07-01", filed="10-01")))
    ) == [
        (1, at("07-01"), at("09-10")),
        (2, at("09-10"), at("09-10")),
    ]


def test_late_payments_and_logins_retract_candidates(spark, folder, feed, players):
    job = LiveCandidates(
        folder, players, create_local_df(spark, [], schemas.LEDGER), AS_OF
    )
    assert (
        job.catch_up(
            feed.after(*[login(account, "11-01 08:00") for account in (1, 2, 3)])
        ).count()
        == 3
    )
    late_stream = feed.after(
        payment(1, "08-05"), login(2, "10-31 20:00"), login(3, "10-31 20:00")
    )
    assert collect_sorted_rows(job.catch_up(late_stream)) == [(2, day("10-31"))]


def test_late_login_corrects_or_clears_ledger_date(spark, folder, feed, players):
    ledger_df = create_local_df(
        spark,
        [(1, day("10-30")), (2, None), (3, None), (4, day("10-01"))],
        schemas.LEDGER,
    )
    job = LiveLedger(folder, players, ledger_df, AS_OF)
    initial_df = job.catch_up(
        feed.after(*[login(account, "11-01 08:00") for account in (1, 2, 3)])
    )
    assert [status for _, _, status in collect_sorted_rows(initial_df)] == [
        "cooling",
        "stamped",
        "stamped",
    ]
    assert collect_sorted_rows(
        job.catch_up(
            feed.after(*[login(account, "10-31 20:00") for account in (1, 2, 3)])
        )
    ) == [
        (1, day("10-30"), "cooling"),
        (2, day("10-31"), "stamped"),
        (3, None, "waiting"),
    ]


def test_late_login_updates_sliding_window_counts(folder, feed):
    job = RollingActiveCounts(folder)
    assert job.catch_up(feed.after(payment(1, "09-01"))).isEmpty()
    assert (
        job.catch_up(
            feed.after(login(1, "09-01 10:00"), login(2, "09-03 09:30"))
        ).count()
        == 25 + 24
    )
    updated_df = job.catch_up(feed.after(login(1, "09-02 10:00")))
    counts = {
        end: (active, logins) for end, active, logins in collect_sorted_rows(updated_df)
    }
    assert [
        counts[at(end)]
        for end in ("09-02 09:00", "09-02 10:00", "09-03 10:00", "09-04 09:00")
    ] == [
        (1, 1),
        (1, 2),
        (2, 2),
        (1, 1),
    ]
    assert collect_sorted_rows(
        job.catch_up(feed.after(login(1, "09-01 10:00")))
    ) == collect_sorted_rows(updated_df)


def test_window_counts_are_applied_exactly_once_across_crashes(folder, feed, crash):
    job = RollingActiveCounts(folder)
    stream = feed.after(login(1, "09-01 10:30"), login(1, "09-01 10:40"))
    crash(job, stream)
    crash(job, stream)
    counts = job.catch_up(feed.after(login(1, "09-01 10:30"), login(1, "09-01 10:50")))
    assert [row[1:] for row in collect_sorted_rows(counts)] == [(1, 3)] * 24


@pytest.mark.parametrize("partitioned", [False, True])
def test_backfill_spans_multiple_runs_and_is_idempotent(
    spark, folder, tmp_path, monkeypatch, partitioned
):
    inputs = write_tables(
        spark,
        tmp_path,
        game_events=[payment(day % 2, f"09-0{day}") for day in range(1, 7)],
    )
    if partitioned:
        inputs["game_events"].write.partitionBy(schemas.EVENT_PARTITIONS).parquet(
            str(tmp_path / "log")
        )
        inputs = Inputs(spark, inputs.folder, {"game_events": str(tmp_path / "log")})
    job = LivePayers(folder)
    expected = [(0, at("09-02"), at("09-06")), (1, at("09-01"), at("09-05"))]
    original_start, commits_at_start = job.start, []
    monkeypatch.setattr(
        job,
        "start",
        lambda stream: commits_at_start.append(len(job.table.tags()))
        or original_start(stream),
    )
    assert collect_sorted_rows(backfill(job, inputs)) == expected
    assert len(commits_at_start) == 3 and commits_at_start[0] == 0 < commits_at_start[1]
    batch_tags = job.table.tags()
    assert len(batch_tags) >= 3
    assert (folder / "backfill").exists() != partitioned
    assert collect_sorted_rows(backfill(job, inputs)) == expected
    assert job.table.tags() == batch_tags


def test_late_events_correct_and_retract_triggered_offers(folder, feed, players):
    job = OfferTriggers(folder, players)
    initial_df = job.catch_up(
        feed.after(
            login(1, "09-02"), login(1, "09-03"), login(1, "09-20"), payment(2, "08-02")
        )
    )
    assert collect_sorted_rows(initial_df) == [
        (1, 1, at("09-02"), at("09-03")),
        (1, 2, at("09-20"), None),
    ]
    updated_df = job.catch_up(
        feed.after(login(1, "09-01"), payment(1, "09-20"), login(2, "09-01"))
    )
    assert collect_sorted_rows(updated_df) == [(1, 1, at("09-01"), at("09-02"))]


def test_batch_updates_only_affected_state_and_offers(folder, feed, players):
    job = OfferTriggers(folder, players)
    login_times = ("08:00", "08:00", "09:00:00.000001", "10:00")
    job.catch_up(
        feed.after(
            *[
                login(account, f"09-01 {t}")
                for account in range(1, 50)
                for t in login_times
            ]
        )
    )
    query = job.start(feed.after(login(1, "09-01 11:00"), login(2, "09-01 08:30")))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (49, 1)
    assert [claim for *_, claim in collect_sorted_rows(job.read())] == [
        at("09-01 09:00:00.000001"),
        at("09-01 08:30"),
    ]


def test_accounts_in_same_state_bucket_are_updated_independently(spark, folder, feed):
    accounts = [-2, 0, 1, 2, 2**62]
    job = OfferTriggers(
        folder,
        create_local_df(spark, [(a, at("01-01")) for a in accounts], schemas.PLAYERS),
        buckets=2,
    )
    job.catch_up(
        feed.after(
            *[
                login(a, f"09-02 {hour}:00")
                for a in accounts
                for hour in (12, 10, 10, 11)
            ]
        )
    )
    late_events = [
        login(-2, "09-01"),
        payment(0, "09-03"),
        payment(0, "09-01"),
        login(2, "09-02 10:00"),
    ]
    query = job.start(
        feed.after(*late_events, login(2, "09-02 13:00"), login(2**62, "09-20"))
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (2, 1)
    assert collect_sorted_rows(
        spark.read.parquet(job.table.latest().path).select("account_id")
    ) == [(-2,), (0,), (2**62,)]
    assert collect_sorted_rows(job.read()) == [
        (-2, 1, at("09-01"), at("09-02 10:00")),
        *[
            (account, 1, at("09-02 10:00"), at("09-02 11:00"))
            for account in (1, 2, 2**62)
        ],
        (2**62, 2, at("09-20"), None),
    ]


def test_offers_and_payments_join_once_regardless_of_arrival_order(
    spark, folder, feed, tmp_path
):
    def make_offer(account):
        return account, at("09-01 10:00"), [], None, "low", None

    job = OfferPayments(folder)
    offer_feed = Feed(spark, tmp_path / "offers", schemas.OFFER_LOG)
    assert job.catch_up(
        offer_feed.after(make_offer(1)), feed.after(payment(2, "09-08 10:00"))
    ).isEmpty()
    payments = [
        payment(1, "09-01 10:00"),
        payment(1, "09-02"),
        payment(1, "09-08 10:00:01"),
        payment(2, "09-08 10:00"),
    ]
    matches = job.catch_up(
        offer_feed.after(make_offer(1), make_offer(2)), feed.after(*payments)
    )
    assert collect_sorted_rows(matches.select("account_id", "paid_time")) == [
        (1, at("09-02")),
        (2, at("09-08 10:00")),
    ]
