"""Streaming jobs that update the payer, candidate and ledger tables from the live feed.

Each job runs the batch operator's aggregation as a streaming aggregation, so Spark's state store holds one small
row per account. Only the accounts that changed in a micro-batch are re-evaluated and written.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from giftloom.operators import audience, ledger
from giftloom.plans.candidates import CANDIDATES_SCHEMA
from giftloom.runtime import create_local_df, prefilter
from giftloom.sources import schemas
from giftloom.sources.folders import Folder
from giftloom.sources.stored import UpsertTable
from giftloom.streaming.job import StreamJob, commit_each_update


class LivePayers(StreamJob):
    """Maintains the table of accounts that have ever paid, with their first and last payment times."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = "account_id bigint, first_paid timestamp_ntz, last_paid timestamp_ntz"
        self.table = UpsertTable(folder / "payers", schema, ["account_id"])

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return commit_each_update(audience.payers(events), self.table.upsert)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveCandidates(StreamJob):
    """Maintains the candidates at ``as_of`` as events arrive. A payment or an earlier login may remove a candidate."""

    def __init__(
        self, folder: Folder, players: DataFrame, entries: DataFrame, as_of: datetime
    ):
        super().__init__(folder)
        self.players = players
        self.cooling = ledger.filter_unexpired(entries, as_of)
        self.as_of = as_of
        self.table = UpsertTable(
            folder / "candidates", CANDIDATES_SCHEMA, ["account_id"]
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return commit_each_update(
            audience.summarize_activity(events, self.as_of), self._commit
        )

    def _commit(self, changes: DataFrame, tag: str) -> None:
        players, cooldowns = (
            prefilter(table, changes.select("account_id"))
            for table in (self.players, self.cooling)
        )
        evaluated_accounts = audience.with_exclusion_reason(changes, players, cooldowns)
        self.table.upsert(
            evaluated_accounts.withColumn("deleted", F.col("obstacle").isNotNull()), tag
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LiveLedger(StreamJob):
    """Maintains the ledger, refreshed at ``as_of``, as events arrive.

    Claim dates are always derived from the original entries, so a late-arriving earlier login can correct or clear one.
    """

    def __init__(
        self, folder: Folder, players: DataFrame, entries: DataFrame, as_of: datetime
    ):
        super().__init__(folder)
        self.players = players
        self.entries = entries
        self.as_of = as_of
        self.table = UpsertTable(
            folder / "ledger", schemas.STORED_LEDGER, ["account_id"]
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        empty_candidates = create_local_df(self.folder.spark, [], CANDIDATES_SCHEMA)
        self.table.upsert(
            ledger.refresh(self.entries, empty_candidates, self.as_of), "start"
        )
        return commit_each_update(
            audience.get_recent_logins(events, self.as_of), self._commit
        )

    def _commit(self, logins: DataFrame, tag: str) -> None:
        players, entries = (
            prefilter(table, logins.select("account_id"))
            for table in (self.players, self.entries)
        )
        affected_entries = ledger.blank(entries).join(logins, "account_id", "left_semi")
        self.table.upsert(
            ledger.refresh(
                affected_entries, audience.tenured(logins, players), self.as_of
            ),
            tag,
        )

    def read(self) -> DataFrame:
        return self.table.read()
