"""Helpers for building small corpus tables. All texts, URLs and vectors are synthetic test data."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\n",
    "one",
    " leading and trailing ",
    "two  spaces   three" + " " * 40 + "many",
    "tab\tline\nreturn\r\n \n next \t\x0b\x0c end",
    "a ▁marker▁ ▁▁ in▁the text▁",
    "no\u00a0 break\u2003  wide\u3000 \u0085 next\u1680 \u205f  line\x1c \x00 nul",
    "ÀÉ à é 中文 字符 👩‍👩‍👧 e\u0301 \ufffd ⁇",
    "it's we'll 12345 3.14 <s> </s> <unk> <0x41>",
    "stop<|endoftext|> and  <|endoftext|>\n\n <|endoftext|>  go",
    "x" * 3000,
]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def make_embeddings_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "vec_id long, embedding array<float>")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to ``df`` whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("extra") for name in names})


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
