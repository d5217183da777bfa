"""Queries that run each corpus operator with its production settings, given a Spark session and a data directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.llm import (
    byte_pairs,
    capture_index,
    embedding_duplicates,
    language_model,
    line_dedup,
    near_duplicates,
    packing,
    sentence_pieces,
    top_k,
    toxicity,
    url_filter,
    warc,
)
from giftloom.llm.url_filter import Rule
from giftloom.runtime import scratch_path
from giftloom.sources.folders import Folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

# Documents with a toxicity probability at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.5

SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: $TOKENIZER_DIR). Only the driver needs it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and the SHA-256 digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), model_path, round_trip=True
    ).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.8 on four-word shingles, and flag those to keep."""
    config = near_duplicates.SimilarityConfig(shingle_words=4, threshold=0.8)
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count, cluster and keep flag at a cosine similarity threshold of 0.9."""
    return embedding_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to new WARC archives, then read back each record with its position in the merged capture index.

    The pages have no timestamp, so the write time is used as the capture time.
    """
    folder = Folder(spark, scratch_path(spark, "archives"))
    warc.write_archives(
        read_table(spark, data_dir, "pages"), folder, captured=F.lit(datetime.now(UTC))
    )
    return capture_index.build_capture_index(
        warc.read_archives(folder, payloads=False)
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def language_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood under an attention model and a word-count model, trained on a 90% split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = read_table(spark, data_dir, "documents")
    return language_model.score_documents(
        documents, held_out, resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )


def train_toxicity_chain(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the two categories in ``labels``: junk (low quality), then toxic."""
    categories = labels.select("doc_id", (F.col("quality") == 0).alias("junk"), "toxic")
    return toxicity.train_chain(documents, categories, ["junk", "toxic"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the classifier chain's predicted probabilities."""
    documents = read_table(spark, data_dir, "documents")
    chain = train_toxicity_chain(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id", toxicity.predict_probabilities(F.col("text"), chain).alias("p")
    ).select(
        "doc_id",
        (F.col("p.toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        F.col("p.toxic").alias("p_toxic"),
        F.col("p.junk").alias("p_junk"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three or more lines that occur earlier in the corpus, and report the removed spans."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by quantized inner product for each embedding whose id is divisible by 50."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.find_top_k_matches(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, count=5
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the token range, token checksum and sequence placement of each document piece."""
    encoded = byte_pairs.encode(
        documents,
        resolve_tokenizer_path(BYTE_PAIR_MODEL, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    pieces = (
        packing.cut(encoded, SEQUENCE_TOKENS)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into sequences of 2,048 tokens."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)
