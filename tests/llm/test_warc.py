"""Tests for WARC archives and the capture index. All pages, URLs and corrupt archives are synthetic."""

import gzip
import hashlib
import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from giftloom.llm import capture_index, warc
from giftloom.runtime import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def write(spark, folder, rows, **options):
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string"),
        "digest",
        "payload",
    )
    warc.write_archives(pages_df, folder, F.timestamp_seconds("page_id"), **options)


def test_pages_round_trip_and_large_duplicates_become_revisits(spark, folder):
    large = "é" * 500
    small = "x" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\n\x00"
    texts = [large, large, small, small, None, "", fake_header, "y" * 2**24, large]
    rows = [
        (page_id, f"http://site.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        (None, None, large),
        rows[0],
        rows[8],
        (9, "http://site.example/a b\r\nPage-ID: 5/é", "z"),
    ]
    write(spark, folder, rows, archive_megabytes=1)

    expected = Counter()
    for page_id, _, text in rows:
        payload = (text or "").encode()
        record_fields = (
            ("revisit", 8, None)
            if text == large and page_id != 8
            else ("response", None, payload)
        )
        expected[
            page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields
        ] += 1
    records = (
        warc.read_archives(folder)
        .withColumn("captured", F.unix_seconds("captured"))
        .collect()
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert (
        Counter(tuple(record[name] for name in columns) for record in records)
        == expected
    )
    assert {"about:blank", "http://site.example/a%20b%0D%0APage-ID:%205/%C3%A9"} < {
        record.url for record in records
    }
    for record in records:
        gzip_member = Path(folder.path, record.archive).read_bytes()[
            record.offset : record.offset + record.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\n".encode()
        )
        assert record.captured == (record.page_id or 0)


def test_revisit_payloads_are_resolved_unless_response_is_missing(spark, folder):
    texts = {page_id: "popular " * 200 for page_id in range(40)} | {
        40: "lost " * 200,
        41: "lost " * 200,
        42: None,
    }
    write(spark, folder, [(page_id, None, text) for page_id, text in texts.items()])
    records_df = warc.with_revisited_payloads(
        warc.read_archives(folder).filter("page_id != 41"), bytes_per_task=8000
    )
    expected = [(page_id, texts[page_id].encode()) for page_id in range(40)] + [
        (40, None),
        (42, b""),
    ]
    assert collect_sorted_rows(records_df.select("page_id", "payload")) == expected


def test_index_files_are_sorted_and_point_to_their_records(spark, folder):
    rows = [
        (page_id, f"http://{'cab'[page_id % 3]}.example/", f"page {page_id}.")
        for page_id in range(30)
    ]
    write(spark, folder / "archives", rows)
    index_df = capture_index.build_capture_index(
        warc.read_archives(folder / "archives", payloads=False)
    )
    capture_index.write_index(index_df, folder / "index", file_rows=7)

    lines_per_file = [
        path.read_text().splitlines()
        for path in sorted(Path(folder.path, "index").glob("part-*"))
    ]
    lines = sum(lines_per_file, [])
    assert list(map(len, lines_per_file)) == [7, 7, 7, 7, 2] and lines == sorted(lines)
    assert lines[0].startswith("example,a)/ 19700101000001 {")
    for _, timestamp, location in (line.split(" ", 2) for line in lines):
        location = json.loads(location)
        gzip_member = Path(folder.path, "archives", location["filename"]).read_bytes()[
            location["offset"] :
        ][: location["length"]]
        assert f"page {int(timestamp[-2:])}.".encode() in gzip.decompress(gzip_member)


@pytest.mark.parametrize("fault", ["cut off", "changed payload"])
def test_corrupt_archive_raises_with_byte_offset(folder, fault):
    record = warc._serialize_record(
        1,
        b"http://site.example/",
        0,
        b"some text",
        hashlib.sha1(b"some text").digest(),
        None,
    )
    folder.create()
    corrupt_member = (
        gzip.compress(record)[:-9]
        if fault == "cut off"
        else gzip.compress(record.replace(b"some", b"more"))
    )
    Path(folder.path, "damaged.warc.gz").write_bytes(
        gzip.compress(record) + corrupt_member
    )
    with pytest.raises(PythonException, match="damaged record at byte [1-9]"):
        warc.read_archives(folder).collect()


@pytest.mark.parametrize("count", [0, 1, 2, 5, 16])
def test_loser_tree_merges_any_number_of_sorted_runs(count):
    rng = random.Random(count)
    runs = [
        sorted((rng.randrange(20),) for _ in range(rng.choice([0, 1, 30, 30])))
        for _ in range(count)
    ]
    assert list(capture_index.merge_runs(runs)) == sorted(sum(runs, []))


def test_capture_index_is_sorted_when_url_spans_many_shards(spark):
    url_keys = {
        "https://me@www.Hot.example:443#top": "example,hot)/",
        "http://hot.example/": "example,hot)/",
        None: "",
    }
    url_keys |= {
        f"http://{name}.example/p?q": f"example,{name})/p?q" for name in "abxyz"
    } | {"About:X": "about:x"}
    rng = random.Random(0)
    rows = [
        (
            rng.choice(list(url_keys)),
            rng.choice([None, *range(1, 9)]),
            f"{n % 7}.warc.gz",
            n,
        )
        for n in range(600)
    ]
    captures_df = create_local_df(
        spark, rows, "url string, seconds long, archive string, offset long"
    )
    captures_df = with_conflicting_columns(
        captures_df.withColumn("captured", F.timestamp_seconds("seconds")),
        "run",
        "position",
    )
    expected, capture_counts = [], Counter()
    for url, _, _, offset in sorted(
        rows, key=lambda row: (url_keys[row[0]], row[1] or 0, *row[2:])
    ):
        capture_counts[url_keys[url]] += 1
        expected.append(
            (
                len(expected),
                url_keys[url],
                capture_counts[url_keys[url]],
                offset,
                "extra",
            )
        )
    index_df = capture_index.build_capture_index(captures_df, shard_rows=25)
    assert (
        collect_sorted_rows(
            index_df.select("position", "url_key", "capture_no", "offset", "run")
        )
        == expected
    )


def test_empty_input_produces_empty_index(spark, folder):
    write(spark, folder, [])
    index_df = capture_index.build_capture_index(
        warc.with_revisited_payloads(warc.read_archives(folder))
    )
    capture_index.write_index(index_df, folder / "index")
    assert (
        collect_sorted_rows(index_df)
        == collect_sorted_rows(spark.read.text((folder / "index").path))
        == []
    )
