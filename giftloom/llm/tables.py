"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.runtime import scratch_path

# Number of most frequent keys to broadcast join. No remaining key can account for more than 0.1% of the rows.
HOT_KEYS = 1000

# Small row groups let a materialized table be split evenly, even if the tasks that wrote it were skewed.
ROW_GROUP_BYTES = 4 * 2**20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage, so it survives executor loss, and read it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sanitize_text(text: Column) -> Column:
    """Replace null ``text`` with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, the sanitized ``text`` and ``extra_cols``."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text(F.col("text")).alias("text"),
        *extra_cols
    )


def select_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``vec_id``, null if the embedding is missing or has a null or non-finite component.

    Rows with a null id are dropped. Rows sharing an id are deduplicated by keeping the minimum valid vector.
    """
    is_valid = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    return (
        vectors_df.filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def skew_join_summary(
    rows: DataFrame, summary_df: DataFrame, join_keys: list[str], size: str
) -> DataFrame:
    """Inner join skewed ``rows`` to ``summary_df``, which has one row per key with its row count in column ``size``.

    The most frequent keys use a broadcast join, so only the remaining rows are shuffled. Both inputs are scanned more
    than once and should be materialized with ``stored``.
    """
    hot_keys_df = summary_df.orderBy(F.desc(size), *join_keys).limit(HOT_KEYS)
    remaining_df = rows.join(
        F.broadcast(hot_keys_df.select(join_keys)), join_keys, "left_anti"
    )
    return rows.join(F.broadcast(hot_keys_df), join_keys).unionByName(
        remaining_df.join(summary_df, join_keys)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per element inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
