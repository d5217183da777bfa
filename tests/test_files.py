"""Tests for file readers and writers. All file contents, including malformed ones, are synthetic."""

import csv
import json
import math
import os
import time
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from giftloom.errors import InvalidInputError
from giftloom.plans import upkeep
from giftloom.plans.purchases import export_wide
from giftloom.runtime import create_local_df
from giftloom.sources import schemas, wide_matrix
from giftloom.sources.event_exports import EXPORT_HEADER, stream_exports, write_exports
from giftloom.sources.inputs import Inputs
from giftloom.sources.ledger_files import write_ledger_json
from giftloom.sources.reports import ReportStore
from giftloom.streaming.landing import ExportLoader
from tests.awkward import NAMES
from tests.support import (
    AS_OF,
    at,
    day,
    make_events_df,
    purchase,
    collect_sorted_rows,
    write_tables,
)


def read_json_lines(folder, pattern):
    return [
        json.loads(line)
        for file in Path(folder).glob(pattern)
        for line in file.read_text().splitlines()
    ]


def test_exported_events_round_trip_and_load_exactly_once(spark, folder, tmp_path):
    texts = [*NAMES, "a\tb\t", '""', "\\N", "#", "\r", None]
    events = [
        purchase(None, text, text, "09-01 01:02:03.000004", None) for text in texts
    ] * 2
    landing_dir = tmp_path / "inbox"
    loader = ExportLoader(folder)
    write_exports(make_events_df(spark, *events), str(landing_dir / "monday"))
    for _ in range(2):
        assert collect_sorted_rows(
            loader.catch_up(stream_exports(spark, str(landing_dir)))
        ) == collect_sorted_rows(make_events_df(spark, *events))
    write_exports(make_events_df(spark, purchase(1, "A")), str(landing_dir / "tuesday"))
    assert (
        loader.catch_up(stream_exports(spark, str(landing_dir))).count()
        == len(events) + 1
    )
    assert loader.bad_lines.read().isEmpty()
    input_df = Inputs(spark, "unused", {"game_events": loader.events.folder.path})[
        "game_events"
    ]
    assert collect_sorted_rows(input_df) == collect_sorted_rows(loader.read())


def test_large_partition_is_exported_as_small_files_without_data_loss(
    spark, folder, tmp_path
):
    events_df = make_events_df(
        spark, *[purchase(account_id, "A\nB") for account_id in range(10)]
    )
    landing_dir = tmp_path / "inbox"
    write_exports(events_df.coalesce(1), str(landing_dir), rows_per_file=4)
    assert sorted(
        file.read_text().count('"A\nB"') for file in landing_dir.glob("*.csv")
    ) == [2, 4, 4]
    assert collect_sorted_rows(
        ExportLoader(folder).catch_up(stream_exports(spark, str(landing_dir)))
    ) == collect_sorted_rows(events_df)


def test_late_export_is_loaded_and_redelivery_is_ignored(spark, folder, tmp_path):
    def write_and_ingest(filename, days_old):
        (landing_dir / filename).write_text(
            ",".join(EXPORT_HEADER) + "\n1,2020-09-01 10:00:00,2020-09-01,login,,,\n"
        )
        os.utime(landing_dir / filename, (time.time() - days_old * 86_400,) * 2)
        return (
            ExportLoader(folder)
            .catch_up(stream_exports(spark, str(landing_dir)))
            .count()
        )

    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    assert [
        write_and_ingest("new.csv", 0),
        write_and_ingest("old.csv", 30),
        write_and_ingest("old.csv", 0),
    ] == [1, 2, 2]


def test_malformed_lines_are_quarantined(spark, folder, tmp_path):
    valid_line = "1,2020-09-01 10:00:00.5,2020-09-01,login,,,"
    malformed_lines = [
        "x" + valid_line,
        "1,noon,2020-09-01,login,,,",
        "1,2020-09-01",
        valid_line + ",extra",
        valid_line.replace("login", ""),
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/export.csv").write_text(
        "\r\n".join([",".join(EXPORT_HEADER), *malformed_lines, valid_line]),
        "utf-8-sig",
    )
    loader = ExportLoader(folder)
    loaded_df = loader.catch_up(stream_exports(spark, str(tmp_path / "inbox")))
    assert collect_sorted_rows(loaded_df.select("event_time")) == [
        (at("09-01 10:00:00.5"),)
    ]
    quarantined_rows = loader.bad_lines.read().collect()
    assert len(quarantined_rows) == len(malformed_lines)
    assert set(malformed_lines[:4]) <= {
        row.bad_line.strip() for row in quarantined_rows
    }
    assert all(row.source_file.endswith("export.csv") for row in quarantined_rows)


def test_export_with_mismatched_header_is_rejected(spark, folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/export.csv").write_text(
        ",".join(reversed(EXPORT_HEADER)) + "\n0,,,login,2020-09-01,,1\n"
    )
    with pytest.raises(StreamingQueryException):
        ExportLoader(folder).catch_up(stream_exports(spark, str(tmp_path / "inbox")))
    assert ExportLoader(folder).read().isEmpty()


def test_lookup_tables_and_account_lists_are_read_from_csv(spark, tmp_path):
    files = {
        "item_catalogue": '\N{BYTE ORDER MARK}品項,次數,分類-細分\n"a, b",9,x\n c ,8,\n',
        "gift_map": "gifts_id,line_no,label\n007,5,x1\n",
        "score_requests": "#account_id\n5000000001\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    inputs = Inputs(
        spark, "unused", {name: str(tmp_path / f"{name}.csv") for name in files}
    )
    assert collect_sorted_rows(inputs["item_catalogue"]) == [
        (1, "a, b", "x"),
        (2, " c ", None),
    ]
    assert collect_sorted_rows(inputs["gift_map"]) == [(5, "x1", "007")]
    assert collect_sorted_rows(inputs["score_requests"]) == [(5000000001,)]
    with pytest.raises(InvalidInputError, match="品項"):
        Inputs(spark, "unused", {"item_catalogue": str(tmp_path / "gift_map.csv")})[
            "item_catalogue"
        ]


def test_every_wide_file_starts_with_header(spark, tmp_path):
    cells = [
        (account_id, NAMES[account_id % len(NAMES)], account_id + 1)
        for account_id in range(40)
    ]
    wide_matrix.write_wide_matrix(
        create_local_df(spark, cells, schemas.MATRIX), str(tmp_path / "wide")
    )
    actual_cells = []
    for file in (tmp_path / "wide").glob("part-*"):
        with file.open(newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == ["#account_id", *sorted(NAMES)]
        for account_id, *counts in rows:
            actual_cells += [
                (int(account_id), item, int(cnt))
                for item, cnt in zip(header[1:], counts, strict=True)
            ]
    assert sorted(cell for cell in actual_cells if cell[2]) == cells


def test_wide_export_overwrites_previous_export(spark, workspace):
    export_wide(create_local_df(spark, [(1, "old", 1)], schemas.MATRIX), workspace)
    path = export_wide(
        create_local_df(spark, [(2, "new", 3)], schemas.MATRIX), workspace
    )
    assert collect_sorted_rows(wide_matrix.read_wide_cells(spark, path)) == [
        (2, "new", 3)
    ]


@pytest.mark.parametrize("name", ["item {}", 'line\r\nbreak, "{}"'])
def test_wide_matrix_round_trips_beyond_csv_parser_column_limit(spark, tmp_path, name):
    cells = [(i % 3, name.format(i), i + 1) for i in range(25_000)]
    wide_matrix.write_wide_matrix(
        create_local_df(spark, cells, schemas.MATRIX), str(tmp_path / "wide")
    )
    assert collect_sorted_rows(
        wide_matrix.read_wide_cells(spark, str(tmp_path / "wide"))
    ) == sorted(cells)


def test_reads_wide_files_exported_from_spreadsheets(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        '\N{BYTE ORDER MARK}#account_id,a,A\r\n1,2.0,0.0\r\n2,0,"5"\r\n'
    )
    assert collect_sorted_rows(wide_matrix.read_wide_cells(spark, str(tmp_path))) == [
        (1, "a", 2),
        (2, "A", 5),
    ]


@pytest.mark.parametrize(
    "line", ["2,1.5,0", "2,,0", "x,1,0", "2,1", "2,1,0,0", "#account_id,b,a"]
)
def test_malformed_wide_file_raises_on_read(spark, tmp_path, line):
    (tmp_path / "wide.csv").write_text(f"#account_id,a,b\n1,1,1\n{line}\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        wide_matrix.read_wide_cells(spark, str(tmp_path)).collect()


def test_ledger_import_records_rejected_entries_with_cause(spark, tmp_path, workspace):
    file_contents = ['{"1": "", "x": "", "2": "2020-13-01"}', '{"3": ""', None, "{}"]
    inputs = write_tables(
        spark,
        tmp_path,
        ledger_files=[
            (file_id, AS_OF, body) for file_id, body in enumerate(file_contents)
        ],
    )
    assert collect_sorted_rows(upkeep.import_ledger(inputs, workspace)) == [
        (1, None, 0, 1)
    ]
    rejected_df = spark.read.parquet(
        (workspace.folder / "rejected_ledger_entries").path
    )
    assert collect_sorted_rows(rejected_df.select("file_id", "key", "cause")) == [
        (0, "2", "bad_date"),
        (0, "x", "bad_account"),
        (1, None, "unreadable_file"),
        (2, None, "unreadable_file"),
    ]


def test_ledger_is_exported_as_size_bounded_json_objects(spark, tmp_path):
    entries = [
        (account_id, day("10-30") if account_id % 2 else None)
        for account_id in range(1, 101)
    ]
    write_ledger_json(
        create_local_df(spark, entries, schemas.LEDGER),
        str(tmp_path / "json"),
        entries_per_object=10,
    )
    objects = read_json_lines(tmp_path / "json", "part-*")
    assert max(map(len, objects)) <= 25
    merged = sorted((int(key), value) for obj in objects for key, value in obj.items())
    assert merged == [
        (account_id, str(claim_date or "")) for account_id, claim_date in entries
    ]


def test_ledger_round_trips_through_json(spark, tmp_path):
    entries = [
        (account_id, day("10-30") if account_id % 2 else None)
        for account_id in range(1, 31)
    ]
    write_ledger_json(
        create_local_df(spark, entries, schemas.LEDGER),
        str(tmp_path / "ledger.json"),
        entries_per_object=10,
    )
    inputs = Inputs(
        spark,
        "unused",
        dict.fromkeys(["cooldown_ledger", "ledger_files"], str(tmp_path / "*.json")),
    )
    assert collect_sorted_rows(inputs.or_empty("cooldown_ledger")) == entries
    assert (
        inputs["ledger_files"].dtypes
        == create_local_df(spark, [], schemas.LEDGER_FILES).dtypes
    )


def test_missing_json_ledger_is_empty_but_corrupt_ledger_raises(spark, tmp_path):
    inputs = Inputs(spark, "unused", {"cooldown_ledger": str(tmp_path / "ledger.json")})
    assert inputs.or_empty("cooldown_ledger").isEmpty()
    (tmp_path / "ledger.json").write_text('{\n  "1": "",\n  "2": "2020-10')
    with pytest.raises(InvalidInputError, match="unreadable_file"):
        inputs.or_empty("cooldown_ledger")


def test_report_envelope(spark, folder):
    ReportStore(folder).publish(
        create_local_df(
            spark, [(7, AS_OF, ["007"], math.nan, None, "A")], schemas.OFFER_LOG
        )
    )
    offer = {
        "#account_id": "7",
        "gifts_id": ["007"],
        "avg_scores": None,
        "pred_proba": None,
        "group": "A",
    }
    assert read_json_lines(folder.path, "report_time=2020-11-01T10-00-00/part-*") == [
        {
            "result": [offer],
            "#event_name": "gift_offer",
            "#type": "track",
            "ts": 1604224800,
        }
    ]


def test_republishing_overwrites_only_matching_report_partition(spark, folder):
    def make_offers_df(account_ids, report_time):
        return create_local_df(
            spark,
            [
                (account_id, report_time, [], 0.5, "low", "A")
                for account_id in account_ids
            ],
            schemas.OFFER_LOG,
        )

    reports = ReportStore(folder, offers_per_document=10)
    same_second_time = at("11-01 10:00:00.25")
    reports.publish(
        make_offers_df(range(100), AS_OF).union(make_offers_df([1], same_second_time))
    )
    assert (
        max(
            len(document["result"])
            for document in read_json_lines(folder.path, "report_time=*/part-*")
        )
        <= 25
    )
    reports.publish(make_offers_df([2], AS_OF))
    assert collect_sorted_rows(reports.read().select("account_id")) == [("1",), ("2",)]
    raw_df = spark.read.option("recursiveFileLookup", True).json(
        reports.location(AS_OF).path
    )
    assert collect_sorted_rows(raw_df.select("result.#account_id")) == [(["2"],)]
    assert spark.read.json(folder.path).count() == 2
    assert collect_sorted_rows(reports.read(same_second_time).select("account_id")) == [
        ("1",)
    ]
