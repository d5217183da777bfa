"""Read and write the JSON reports that the game backend uses to deliver gifts."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.functions.times import epoch_seconds
from giftloom.runtime import broadcast_if_small, create_local_df
from giftloom.sources.folders import Folder

EVENT_NAME = "gift_offer"
EVENT_TYPE = "track"
DOCUMENT_SCHEMA = (
    "result array<struct<`#account_id`: string, gifts_id: array<string>, avg_scores: double, "
    "pred_proba: string, group: string>>, `#event_name` string, `#type` string, ts bigint"
)


class ReportStore:
    """Stores reports in one folder per report time. Each folder contains only that report's documents.

    A report is split into documents of about ``offers_per_document`` offers, so that no task or reader
    has to hold the whole report in memory.
    """

    def __init__(
        self,
        folder: Folder,
        event_name: str = EVENT_NAME,
        offers_per_document: int = 1000,
    ):
        self.folder = folder
        self.event_name = event_name
        self.offers_per_document = offers_per_document

    def publish(self, offers: DataFrame) -> None:
        """Publish a report for each ``report_time`` in ``offers``, replacing any existing report for that time.

        The existing report is first moved to a hidden archive, so readers never see both versions.
        """
        staging_dir = self.folder.draft()
        writer = self._documents(offers).write.partitionBy("report_time")
        writer.option("ignoreNullFields", False).json(staging_dir.path)
        for report in staging_dir.find("report_time=*"):
            target = self.folder / report.name
            if target.exists():
                target.publish_as(
                    self.folder / "_replaced" / report.name / uuid.uuid4().hex
                )
            report.publish_as(target)

    def location(self, report_time: datetime) -> Folder:
        """Return the partition folder for ``report_time``."""
        return self.folder / f"report_time={format_path_timestamp(report_time)}"

    def has(self, report_time: datetime) -> bool:
        """Return whether a report has been published for ``report_time``."""
        return self.location(report_time).exists()

    def read(self, report_time: datetime | None = None) -> DataFrame:
        """Return one row per offer in the report for ``report_time``, or in all reports if it is omitted."""
        reports = self.folder.find(
            f"report_time={format_path_timestamp(report_time) if report_time else '*'}"
        )
        return read_reports(self.folder.spark, [report.path for report in reports])

    def _documents(self, offers: DataFrame) -> DataFrame:
        document_counts = offers.groupBy("report_time").agg(
            F.ceil(F.count("*") / self.offers_per_document).alias("documents")
        )
        offer_struct = F.struct(
            F.col("account_id").cast("string").alias("#account_id"),
            "gifts_id",
            F.when(F.abs("avg_scores") < float("inf"), F.col("avg_scores")).alias(
                "avg_scores"
            ),
            "pred_proba",
            F.col("ab_group").alias("group"),
        )
        return (
            offers.join(broadcast_if_small(document_counts), "report_time")
            .groupBy("report_time", F.pmod(F.xxhash64("account_id"), "documents"))
            .agg(F.sort_array(F.collect_list(offer_struct)).alias("result"))
            .select(
                "result",
                F.lit(self.event_name).alias("#event_name"),
                F.lit(EVENT_TYPE).alias("#type"),
                epoch_seconds("report_time").alias("ts"),
                _format_path_timestamp_column(F.col("report_time")).alias(
                    "report_time"
                ),
            )
        )


def read_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the report documents under ``paths`` and return one row per offer."""
    reader = spark.read.schema(DOCUMENT_SCHEMA).options(
        mode="FAILFAST", recursiveFileLookup=True
    )
    documents = (
        reader.json(paths) if paths else create_local_df(spark, [], DOCUMENT_SCHEMA)
    )
    return documents.select("ts", "#event_name", "#type", F.inline("result")).toDF(
        "ts",
        "event_name",
        "event_type",
        "account_id",
        "gifts_id",
        "avg_scores",
        "pred_proba",
        "ab_group",
    )


def format_path_timestamp(timestamp: datetime) -> str:
    """Format ``timestamp`` for use in folder names, e.g. ``2020-11-01T10-00-00``."""
    formatted = timestamp.isoformat().replace(":", "-")
    return formatted.rstrip("0") if timestamp.microsecond else formatted


def _format_path_timestamp_column(timestamp: Column) -> Column:
    return F.translate(timestamp.cast("string"), " :", "T-")
