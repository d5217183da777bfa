"""Streaming jobs that maintain offers and their matching payments."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from giftloom import rules
from giftloom.functions.draws import random_int
from giftloom.functions.events import is_login, is_payment, is_disqualifying_payment
from giftloom.functions.times import (
    epoch_micros,
    from_epoch_micros,
    hours_interval,
    week_start,
)
from giftloom.operators.cycles import explode_offers, with_offers_at_login
from giftloom.operators.outcomes import OFFER_KEYS, converts
from giftloom.runtime import prefilter
from giftloom.sources.folders import Folder
from giftloom.sources.stored import UpsertTable
from giftloom.streaming.job import StreamJob, commit_each_update

MICROS_PER_DAY = 86_400 * 10**6

# Prime, so that account ids with a fixed stride are distributed evenly across buckets.
STATE_BUCKETS = 4093

EVENT_TIME_COLUMNS = ["account_id", "is_login", "micros"]

# Per-bucket state, packed as int64 arrays: run-length encoded (account_id, is_login) keys, then all timestamps.
PACKED_STATE_SCHEMA = "runs binary, micros binary"

# An account's logins and its first payment (an array of at most one element), both in epoch microseconds.
RELEVANT_TIMES_SCHEMA = "logins array<bigint>, payments array<bigint>"
ACCOUNT_CYCLES_SCHEMA = "account_id bigint, offers array<struct<offer_time: timestamp_ntz, claim_time: timestamp_ntz>>"
MATCHES_SCHEMA = "account_id bigint, report_time timestamp_ntz, paid_time timestamp_ntz, pred_proba string, ab_group string"


class OfferTriggers(StreamJob):
    """Evaluates the offer, claim and cooldown cycle at every login instead of once a day.

    A late event can change every subsequent offer, so Spark's state store holds each account's relevant event
    times, and the account's offers are recomputed whenever a micro-batch changes those times.

    Tenure and cooldown only change at midnight, so an offer is triggered by the first login of a day and claimed at
    the second login of that day or the first of a later day. Other logins have no effect. They are also pruned
    before the shuffle, so that a very active account does not skew one task.

    Spark calls Python once per state key, which costs far more than processing one account. Accounts are therefore
    grouped into ``buckets`` state keys. Aim for a few thousand accounts per bucket; the count must not change later.
    """

    def __init__(
        self, folder: Folder, players: DataFrame, buckets: int = STATE_BUCKETS
    ):
        super().__init__(folder)
        self.players, self.buckets = players, buckets
        self.table = UpsertTable(
            folder / "offers", ACCOUNT_CYCLES_SCHEMA, ["account_id"]
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        event_times = events.where(is_login() | is_disqualifying_payment()).select(
            "account_id",
            is_login().alias("is_login"),
            epoch_micros("event_time").alias("micros"),
        )
        pruned = event_times.mapInPandas(_prune_events, event_times.schema)
        by_bucket = pruned.withColumn(
            "bucket", F.pmod("account_id", F.lit(self.buckets))
        ).groupBy("bucket")
        output_schema = f"account_id bigint, {RELEVANT_TIMES_SCHEMA}"
        updates = by_bucket.applyInPandasWithState(
            _update_bucket_state,
            output_schema,
            PACKED_STATE_SCHEMA,
            "update",
            "NoTimeout",
        )
        return commit_each_update(updates, self._commit)

    def _commit(self, updates: DataFrame, tag: str) -> None:
        logins = F.transform("logins", from_epoch_micros)
        first_paid = from_epoch_micros(F.get("payments", 0))
        accounts = updates.select(
            "account_id", logins.alias("logins"), first_paid.alias("first_paid")
        )
        self.table.upsert(
            with_offers_at_login(
                accounts, prefilter(self.players, updates.select("account_id"))
            ),
            tag,
        )

    def read(self) -> DataFrame:
        return explode_offers(self.table.read())


def _to_event_array(pdf: pd.DataFrame) -> np.ndarray:
    return np.array([pdf[name].to_numpy() for name in EVENT_TIME_COLUMNS], np.int64)


def _is_run_start(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the columns that start a new run of equal keys."""
    is_start = np.ones(keys.shape[1], bool)
    is_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return is_start


def _relevant_event_indices(events: np.ndarray) -> np.ndarray:
    """Return the indices of each account's first payment and first two logins per day, in event sort order.

    For duplicate events, the first occurrence is kept.
    """
    indices = np.lexsort(events[::-1])
    indices = indices[_is_run_start(events.take(indices, axis=1))]
    account_ids, login_flags, micros = events.take(indices, axis=1)
    is_first = _is_run_start(
        np.array([account_ids, login_flags, login_flags * (micros // MICROS_PER_DAY)])
    )
    return indices[is_first | (np.roll(is_first, 1) & (login_flags == 1))]


def _prune_events(pdfs: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (pdf.take(_relevant_event_indices(_to_event_array(pdf))) for pdf in pdfs)


def _update_bucket_state(
    key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new events into a bucket's state and yield the event times of the accounts that changed."""
    events = _unpack_state(*(state.get if state.exists else (b"", b"")))
    changed_accounts = set()
    for pdf in pdfs:
        combined = np.hstack([events, _to_event_array(pdf)])
        indices = _relevant_event_indices(combined)
        changed_accounts.update(
            combined[0, indices[indices >= events.shape[1]]].tolist()
        )
        events = combined.take(indices, axis=1)
    if changed_accounts:
        run_starts = np.flatnonzero(_is_run_start(events[:2]))
        runs = np.vstack(
            [events[:2, run_starts], np.diff(run_starts, append=events.shape[1])]
        )
        state.update((runs.tobytes(), events[2].tobytes()))
        rows = {account_id: [account_id, [], []] for account_id in changed_accounts}
        for start, account_id, login_flag, length in zip(
            run_starts.tolist(), *runs.tolist(), strict=True
        ):
            if account_id in rows:
                rows[account_id][1 if login_flag else 2] = events[
                    2, start : start + length
                ].tolist()
        yield pd.DataFrame(
            dict(zip(("account_id", "logins", "payments"), zip(*rows.values())))
        )


def _unpack_state(packed_runs: bytes, packed_micros: bytes) -> np.ndarray:
    runs = np.frombuffer(packed_runs, np.int64).reshape(3, -1)
    return np.vstack(
        [np.repeat(runs[:2], runs[2], axis=1), np.frombuffer(packed_micros, np.int64)]
    )


class OfferPayments(StreamJob):
    """Joins each payment to the offers from the preceding week, regardless of arrival order."""

    feeds = ("offer_log", "game_events")

    def __init__(self, folder: Folder, salts: int = 4):
        super().__init__(folder)
        self.salts = salts

    def writer(self, offer_log: DataFrame, events: DataFrame) -> DataStreamWriter:
        """Build a salted stream-stream join that distributes an account's payments across ``salts`` keys per week.

        Each offer is replicated to every join key that could hold a matching payment, so ``salts`` must not change later.
        """
        last_week = week_start(
            F.col("report_time") + hours_interval(rules.CONVERSION_HOURS)
        )
        offers = (
            offer_log.select(*OFFER_KEYS, "pred_proba", "ab_group")
            .dropDuplicates(OFFER_KEYS)
            .withColumn(
                "week",
                F.explode(
                    F.sequence(
                        week_start("report_time"), last_week, F.expr("INTERVAL 7 DAYS")
                    )
                ),
            )
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(self.salts - 1))))
        )
        payments = (
            events.where(is_payment())
            .select("account_id", F.col("event_time").alias("paid_time"))
            .dropDuplicates()
            .withColumn("week", week_start("paid_time"))
            .withColumn(
                "salt",
                random_int(self.salts, "payment salt", 0, "paid_time").cast("int"),
            )
        )
        matches = offers.join(payments, ["account_id", "week", "salt"]).where(
            converts(F.col("paid_time"))
        )
        writer = matches.select(
            *OFFER_KEYS, "paid_time", "pred_proba", "ab_group"
        ).writeStream
        return writer.format("parquet").option("path", (self.folder / "matches").path)

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(MATCHES_SCHEMA).parquet(
            (self.folder / "matches").path
        )
