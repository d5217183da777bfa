import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from giftloom.runtime import (
    changed_settings,
    collect_if_small,
    create_local_df,
    materialize,
    scratch_path,
)
from giftloom.sources.stored import AppendTable, SnapshotTable, UpsertTable
from tests.support import day, collect_sorted_rows

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_snapshot_can_be_replaced_with_data_read_from_itself(spark, folder):
    table = SnapshotTable(folder, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    first_snapshot = table.replace(
        create_local_df(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA), "first"
    )
    table.replace(first_snapshot.filter("key = 2"))
    assert collect_sorted_rows(table.read()) == [(2, "b")]
    assert (
        collect_sorted_rows(first_snapshot)
        == collect_sorted_rows(table.read("first"))
        == [(1, "a"), (2, "b")]
    )


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = SnapshotTable(folder, KEY_VALUE_SCHEMA)
    table.replace(create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    failing_col = F.when(F.col("id") < 99, "b").otherwise(F.raise_error("lost"))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select(
                F.col("id").alias("key"), failing_col.alias("value")
            ),
            "broken",
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert not table.has("broken")


def test_tags_are_matched_exactly_and_validated(spark, folder):
    table = SnapshotTable(folder, KEY_VALUE_SCHEMA)
    table.replace(table.read(), "from-monday")
    assert not table.has("monday")
    with pytest.raises(ValueError):
        table.replace(table.read(), "../elsewhere")


def test_appends_are_idempotent_and_readable_by_partition(spark, folder):
    schema = "day date, value string"
    table = AppendTable(folder, schema, ["day"])
    for tag in ("one", "two", "one"):
        table.append(
            create_local_df(spark, [(day("09-01"), tag), (day("09-02"), tag)], schema),
            tag,
        )
    table.append(create_local_df(spark, [], schema), "nothing")
    assert table.read().count() == spark.read.parquet(folder.path).count() == 4
    assert collect_sorted_rows(table.read([day("09-02"), day("09-03")])) == [
        (day("09-02"), "one"),
        (day("09-02"), "two"),
    ]
    assert table.read([]).isEmpty()


def test_upserts_and_deletions_survive_compaction(spark, folder):
    table, expected = (
        UpsertTable(folder, KEY_VALUE_SCHEMA, ["key"], compact_after=2),
        {},
    )
    batches = [
        {1: "a", 2: "b", 3: "c"},
        {1: "d", 2: None},
        {3: None, 4: "e"},
        {2: "f"},
        {},
        {9: None},
    ]
    for batch_id, batch in enumerate(batches):
        changes = create_local_df(spark, batch.items(), KEY_VALUE_SCHEMA).withColumn(
            "deleted", F.isnull("value")
        )
        assert table.upsert(changes, f"batch-{batch_id}")
        expected |= batch
        assert collect_sorted_rows(table.read()) == sorted(
            pair for pair in expected.items() if pair[1]
        )
    assert not table.upsert(
        create_local_df(spark, batches[0].items(), KEY_VALUE_SCHEMA), "batch-0"
    )
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2


def test_write_text_does_not_overwrite_existing_file(folder):
    folder.write_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "first"


def test_collect_if_small_returns_none_above_row_limit(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


def test_changed_settings_are_restored_on_exit(spark):
    with changed_settings(spark, {"spark.giftloom.example": 1}):
        with changed_settings(spark, {"spark.giftloom.example": 2}):
            assert spark.conf.get("spark.giftloom.example") == "2"
        assert spark.conf.get("spark.giftloom.example") == "1"
    assert spark.conf.get("spark.giftloom.example", None) is None


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert materialize(spark.range(3)).count() == 3
    assert scratch_path(spark, "test").startswith(checkpoint_dir)
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
