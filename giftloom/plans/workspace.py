"""Storage for job outputs and state."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from giftloom.models.store import ModelStore
from giftloom.runtime import scratch_path
from giftloom.sources import schemas
from giftloom.sources.folders import Folder
from giftloom.sources.reports import EVENT_NAME, ReportStore, format_path_timestamp
from giftloom.sources.stored import SnapshotTable

log = logging.getLogger(__name__)


class JobStatus(NamedTuple):
    """The outcome, row count and output location of a job or one of its stages."""

    job: str
    succeeded: bool
    rows: int = 0
    detail: str = ""
    location: str = ""

    @classmethod
    def of_error(cls, job: str, error: Exception) -> "JobStatus":
        return cls(job, succeeded=False, detail=f"{type(error).__name__}: {error}")


class Workspace:
    """The root folder for one game's job outputs and state. Candidates and reports can be redirected to ``outputs``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        event_name: str = EVENT_NAME,
        outputs: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.outputs = Folder(spark, outputs or path)
        self.reports = ReportStore(self.outputs / "reports", event_name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the session's shared folder."""
        return cls(spark, scratch_path(spark, "workspace"))

    @cached_property
    def ledger(self) -> SnapshotTable:
        """The cooldown ledger. ``status`` records how the latest update affected each entry."""
        return SnapshotTable(self.folder / "ledger", schemas.STORED_LEDGER)

    def models(self, history: DataFrame | None = None) -> ModelStore:
        """Return the model store, which extends the existing registry in ``history``."""
        return ModelStore(self.folder / "models", history)

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Atomically overwrite the table ``name`` with ``df`` and return the stored rows."""
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        return SnapshotTable(self.folder / name, schema, partition_by).replace(df)

    def record(self, status: JobStatus) -> JobStatus:
        """Log ``status`` and write it to a timestamped JSON file for monitoring."""
        now = datetime.now()
        log.log(logging.INFO if status.succeeded else logging.ERROR, "%s", status)
        payload = json.dumps(
            {"time": now.isoformat(), **status._asdict()}, ensure_ascii=False
        )
        (self.folder / "status").write_text(
            f"{format_path_timestamp(now)}-{uuid.uuid4().hex[:8]}.json", payload
        )
        return status

    def statuses(self) -> DataFrame:
        """Read all job statuses written by ``record``."""
        schema = "time timestamp_ntz, job string, succeeded boolean, rows bigint, detail string, location string"
        return self.spark.read.schema(schema).json((self.folder / "status").path)

    @contextmanager
    def recording_failure(self, job: str) -> Iterator[None]:
        """Record a failed status if the block raises an exception, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.record(JobStatus.of_error(job, error))
            raise
