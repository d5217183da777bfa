"""The smallest sample tables, extended with every kind of edge case their data contracts allow.

All added rows, including the malformed JSON and the garbled names, are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from giftloom.sources import schemas
from giftloom.sources.inputs import Inputs
from tests.support import (
    at,
    day,
    login,
    payment,
    purchase,
    collect_sorted_rows,
    write_tables,
)

HOT_ACCOUNT_ID = 2**62
ACCOUNTS = [HOT_ACCOUNT_ID, -7, 0, *range(1, 30)]
NAMES = [
    "line\nbreak",
    "return\r\n",
    'say "hi", ok',
    "back\\",
    " padded ",
    "`tick`",
    "Case",
    "case",
    "￥",
    "🌟",
]
COUNTS = [
    "",
    "*2",
    "*+3",
    "* 4 ",
    "*-1",
    "*0",
    "*999999999",
    "*1234567890",
    "*2*x",
    "*",
    "*1.0",
    "*2\n",
    "*２",
    "*- 1",
]

LEDGER_BODIES = [
    '{"1": "2020-10-01", "1": "", "2": "", "2": "soon", "3": null, "4": 20201001, "5": ["2020-10-01"], "6": ""}',
    '{"7": "2020-02-30", "8": "2020-2-3", "9": " 2020-10-01", "10": "2020-10-01\\n", "11": "2020-02-29"}',
    '{"012": "", "-13": "", "14\\n": "", "１５": "", "": "", "1234567890123456789": "", "123456789012345678": ""}',
    '{"16": "0000-01-01", "17": "9999-12-31", "\\u00318": "", "19": {}, "20": "1582-10-10", "30": "0001-01-01"}',
    '{"21": ""} trailing',
    '{"22": ""}{"23": ""}',
    '{"24": ""}, {"25": ""}',
    '{"26": ""}]',
    '[{"27": ""}]',
    "{'28': ''}",
    '{"29": "",}',
    "null",
    ' \n{"6": "2020-10-02"}\n ',
]


def _generate_events(rng: random.Random) -> list[tuple]:
    def random_timestamp() -> str:
        """Return a timestamp in the last weeks of the log, often exactly on a run or window boundary."""
        start = at("10-10 10:00") + timedelta(days=rng.randrange(24))
        offset = rng.choice(
            [0, 0, 1e-6, -1e-6, 3600 * rng.randrange(24), rng.uniform(0, 86_400)]
        )
        return f"{start + timedelta(seconds=offset):%m-%d %H:%M:%S.%f}"

    def random_items() -> str:
        return "\t".join(
            rng.choice(["", *NAMES]) + rng.choice(COUNTS)
            for _ in range(rng.randint(1, 5))
        )

    account_ids = [*ACCOUNTS, None]
    return [
        *[login(HOT_ACCOUNT_ID, random_timestamp()) for _ in range(2000)],
        *[login(HOT_ACCOUNT_ID, "10-20 10:00")] * 1000,
        *[
            purchase(HOT_ACCOUNT_ID, random_items(), time=random_timestamp())
            for _ in range(1500)
        ],
        *[
            login(rng.choice(account_ids), random_timestamp(), filed=random_timestamp())
            for _ in range(500)
        ],
        *[
            payment(
                rng.choice(account_ids[15:]),
                random_timestamp(),
                rng.choice([None, "07-31"]),
            )
            for _ in range(20)
        ],
        *[
            purchase(
                rng.choice(account_ids),
                random_items(),
                rng.choice(["shop"] * 6 + ["", None]),
                random_timestamp(),
            )
            for _ in range(150)
        ],
        login(1, "03-08 02:30"),
        login(1, "11-01 01:30"),
        (
            2,
            datetime(1969, 12, 31, 23, 59, 59, 500_000),
            day("10-10"),
            "login",
            "",
            "",
            None,
        ),
        (
            3,
            at("10-10"),
            day("10-10"),
            "a/b=c %20:*",
            "#route",
            "\N{BYTE ORDER MARK}",
            -5,
        ),
        (3, at("10-10"), day("10-10"), "007", None, None, None),
    ]


def _generate_offers(rng: random.Random) -> list[tuple]:
    report_times = [at("09-28 10:00") + timedelta(days=3 * i) for i in range(13)]
    report_times += [
        at("10-10 10:00:00.25"),
        at("10-10 10:30"),
        at("03-08 02:15"),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    return [
        (
            account_id,
            report_time,
            rng.choice(
                [["001", "001", "empty"], [], [None, "禮"], ["002", "003", "004"]]
            ),
            rng.choice([0.5, 1e-9, None, math.nan, -math.inf]),
            rng.choice(["low", "medium", "high", "unknown", "High", None]),
            rng.choice(["A", "B", "A", "B", "b", None]),
        )
        for account_id in ACCOUNTS
        for report_time in rng.sample(report_times, 5)
    ] * 2


def _generate_factors(
    rng: random.Random, keys: list, version: int, rank: int
) -> list[tuple]:
    biases = [0.0, 2.0, 800.0]
    return [
        (
            key,
            version,
            [rng.randint(-2, 2) / 4 for _ in range(rank)],
            rng.choice(biases),
        )
        for key in keys
    ]


def write_edge_case_tables(
    spark: SparkSession, source_dir: Path, output_dir: Path
) -> Inputs:
    rng = random.Random(7)
    items = [f"shop_{name}" for name in NAMES]
    catalogue_rows = [
        *zip(items, ["X", "X", "X1", "培養", "Y", "Y", "", None, "Y", "Z"]),
        ("shop", "Z"),
        ("_Case", "Z"),
    ]
    catalogue_rows += [("shop_Case", "Y"), ("shop_case", "Y"), ("", "Z")]
    registration_times = [
        None,
        at("01-01"),
        at("10-24 23:59"),
        at("10-25"),
        at("10-12 12:00"),
    ]
    claim_dates = [None, None, day("10-24"), day("10-25"), day("12-24")]
    extra_rows = {
        "game_events": _generate_events(rng),
        "players": [(HOT_ACCOUNT_ID, at("01-01"))]
        + [(rng.choice(ACCOUNTS), rng.choice(registration_times)) for _ in range(60)],
        "item_catalogue": [(10_000 + i, *row) for i, row in enumerate(catalogue_rows)],
        "gift_map": [
            (-2, "X1", ""),
            (-1, "X1", "007"),
            (10_000, "X1", "7"),
            (10_001, "Y2", "empty"),
        ],
        "cooldown_ledger": [
            (account_id, rng.choice(claim_dates)) for account_id in ACCOUNTS[1::2]
        ],
        "ledger_files": [
            (-i, at("10-16"), body) for i, body in enumerate(LEDGER_BODIES, start=1)
        ],
        "score_requests": [
            (account_id,) for account_id in [*ACCOUNTS, None, *[HOT_ACCOUNT_ID] * 40]
        ],
        "player_factors": _generate_factors(rng, ACCOUNTS[:25], 12, 30)
        + _generate_factors(rng, ACCOUNTS, 99, 2),
        "item_factors": _generate_factors(rng, items, 12, 30)
        + _generate_factors(rng, items, 3, 2),
        "offer_log": _generate_offers(rng),
        "model_versions": [
            (i, name, version, None, at("10-01"))
            for i, (name, version) in enumerate(
                [("a", "9"), ("a", "010"), ("a", "10"), ("A", "v2"), ("a", "11\n")]
            )
        ],
        "tuning_trials": [
            (run, trial, 10, 0.1, 1.0, 30, precision)
            for run, precisions in {
                1: [math.inf, 0.0, -0.0, None],
                2: [math.nan],
                77: [0.5],
            }.items()
            for trial, precision in enumerate(precisions, start=1)
        ],
    }
    tables = {
        name: collect_sorted_rows(pq.read_table(source_dir / f"{name}.parquet"))
        + extra_rows[name]
        for name in schemas.INPUT_TABLES
    }
    return write_tables(spark, output_dir, **tables)


def split_feeds_randomly(
    inputs: Inputs, output_dir: Path, num_files: int = 4
) -> Inputs:
    """Copy ``inputs``, randomly splitting the rows of each of the two feeds across ``num_files`` files."""
    for name in schemas.INPUT_TABLES:
        table = pq.read_table(inputs.path(name))
        path = output_dir / f"{name}.parquet"
        if name in ("game_events", "offer_log"):
            path.mkdir()
            for i, row_indices in enumerate(
                np.array_split(
                    np.random.default_rng(0).permutation(len(table)), num_files
                )
            ):
                pq.write_table(table.take(row_indices), path / f"{i}.parquet")
        else:
            pq.write_table(table, path)
    return Inputs(inputs.spark, str(output_dir))
