"""Streaming job that incrementally updates the purchase matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from giftloom.functions.events import is_free_purchase
from giftloom.operators.purchases import rejected_purchases
from giftloom.plans.purchases import IncrementalMatrix
from giftloom.sources import schemas
from giftloom.sources.folders import Folder
from giftloom.sources.stored import AppendTable
from giftloom.streaming.job import StreamJob, commit_each_batch


class LiveMatrix(StreamJob):
    """Incrementally merges each micro-batch into the stored matrix and quarantines invalid records."""

    def __init__(self, folder: Folder, catalogue: DataFrame):
        super().__init__(folder)
        self.matrix = IncrementalMatrix(folder / "matrix", catalogue)
        self.rejected = AppendTable(folder / "rejected", schemas.QUARANTINE)

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return commit_each_batch(events.filter(is_free_purchase()), self._commit)

    def _commit(self, events: DataFrame, tag: str) -> None:
        self.rejected.append(rejected_purchases(events), tag)
        self.matrix.merge(tag, events)

    def read(self) -> DataFrame:
        return self.matrix.read().drop("last_part_date")
