"""Turns raw documents into packed training sequences: toxicity, line dedup, near-dedup and packing, in that order.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of name. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.llm import line_dedup, near_duplicates, queries, toxicity
from giftloom.llm.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on ``labels``. Scores the full text, treating null as empty."""
    classifier_chain = queries.train_toxicity_chain(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(
        toxicity.predict_probabilities(F.col("text"), classifier_chain)["toxic"]
        < queries.TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, update ``n_chars``, and drop documents that become blank.

    Null and empty texts are unchanged. Rows with the same id and text are treated as a single document.
    """
    deduped_df = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("given"))
    )
    is_modified = F.col("n_removed") > 0
    original_row = F.col("given")
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.when(is_modified, F.length("text")).otherwise(
            original_row["n_chars"]
        ),
    }
    filtered_df = deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(
        [
            updated_cols.get(name, original_row[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (similarity threshold 0.8, five-word shingles of the full text).

    Rows with the same id and text are deduplicated; different texts sharing an id are kept or dropped together. Rows
    with no words or a null id are never matched.
    """
    return near_duplicates.remove_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into 2,048-token sequences. A null or empty text contributes only its end token."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
