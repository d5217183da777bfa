"""Read and write the ledger as JSON objects that map account ID to ``""`` or ``YYYY-MM-DD``."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.errors import InvalidInputError

ACCOUNT_KEY_PATTERN = r"\A[1-9][0-9]{0,17}\z"
CLAIM_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_json_object(body: Column) -> Column:
    """Parse ``body`` into a map, preserving duplicate keys. Return null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is parsed as the
    first element of an array that must end with a sentinel: the body's own digest, which the body cannot forge.
    """
    digest = F.sha2(body, 256)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"end":"'), digest, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)

    def get_first_if_complete(objects: Column) -> Column:
        is_complete = (F.size(objects) == 2) & (F.get(objects, 1)["end"] == digest)
        return F.when(is_complete, F.get(objects, 0))

    return F.transform(F.array(parsed), get_first_if_complete)[0]


def parse_ledger_files(files: DataFrame) -> DataFrame:
    """Return one row per file and key with the key's last value, plus one row per unreadable file.

    ``cause`` is null for a valid entry, and otherwise 'unreadable_file', 'bad_account' or 'bad_date'.
    """
    parsed_files = files.select(
        "file_id", "saved_time", _parse_json_object(F.col("body")).alias("entries")
    )
    entries = (
        parsed_files.select(
            "file_id",
            "saved_time",
            F.isnull("entries").alias("unreadable"),
            F.posexplode_outer("entries"),
        )
        .filter(F.col("unreadable") | F.col("key").isNotNull())
        .groupBy("file_id", "saved_time", "key")
        .agg(F.max_by("value", "pos").alias("value"))
    )
    key, value = F.col("key"), F.col("value")
    account_id = F.when(key.rlike(ACCOUNT_KEY_PATTERN), key.try_cast("bigint"))
    claimed_date = F.when(value.rlike(CLAIM_DATE_PATTERN), value.try_cast("date"))
    cause = (
        F.when(key.isNull(), "unreadable_file")
        .when(account_id.isNull(), "bad_account")
        .when(claimed_date.isNull() & ~value.eqNullSafe(""), "bad_date")
    )
    return entries.withColumns(
        {"account_id": account_id, "claimed_date": claimed_date, "cause": cause}
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each account's most recently saved valid entry and the number of files with a valid entry for it."""
    latest_entry = F.max(F.struct("saved_time", "file_id", "claimed_date"))
    return (
        entries.filter(F.col("cause").isNull())
        .groupBy("account_id")
        .agg(latest_entry.alias("newest"), F.count("*").alias("file_count"))
        .select("account_id", "newest.claimed_date", "newest.file_id", "file_count")
    )


def read_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Read single-object JSON files into the ``ledger_files`` schema. ``file_id`` is a hash of the file path."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("saved_time"),
        F.col("value").alias("body"),
    )


def read_ledger_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger from JSON files. Invalid data fails the read, because skipping it would end a cooldown."""
    entries = parse_ledger_files(read_ledger_files(spark, path))
    if invalid := entries.filter(F.col("cause").isNotNull()).first():
        raise InvalidInputError(
            f"the ledger at {path} is damaged: {invalid.cause}, key {invalid.key!r}"
        )
    return get_latest_entries(entries).select("account_id", "claimed_date")


def write_ledger_json(
    ledger: DataFrame, path: str, entries_per_object: int = 100_000
) -> None:
    """Write ``ledger`` as JSON objects of about ``entries_per_object`` accounts, one object per file."""
    num_objects = max(1, math.ceil(ledger.count() / entries_per_object))
    claimed_date_str = F.coalesce(F.col("claimed_date").cast("string"), F.lit(""))
    entries = F.sort_array(
        F.collect_list(F.struct(F.col("account_id").cast("string"), claimed_date_str))
    )
    (
        ledger.groupBy(F.pmod(F.xxhash64("account_id"), F.lit(num_objects)))
        .agg(F.to_json(F.map_from_entries(entries)).alias("body"))
        .select("body")
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )
