"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm import bpe, packing, quality, simhash, token_files
from deedflow.llm.embedding_dedup import find_near_duplicate_vectors
from deedflow.llm.line_dedup import remove_similar_lines
from deedflow.llm.neighbours import nearest_neighbours
from deedflow.llm.substring_dedup import remove_repeats
from deedflow.llm.tokenizing import token_count
from deedflow.sources.exports import export_path, read_export
from deedflow.storage.paths import get_content_summary
from deedflow.storage.scratch import scratch_folder

END_OF_DOCUMENT_ID = 1
_SMALL_BYTES_PER_CORE = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. A small table may be a single unsplittable row group, so repartition it across all cores."""
    docs = read_export(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes, _ = get_content_summary(spark, export_path(data_dir, "documents"))
    return (
        docs.repartition(parallelism)
        if size_bytes < parallelism * _SMALL_BYTES_PER_CORE
        else docs
    )


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents reserved for evaluating the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the labelled rows of ``docs``, excluding the holdout set."""
    train_labels = read_export(spark, data_dir, "labels").filter(~held_out())
    return quality.train(quality.sample_labelled_texts(docs, train_labels, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using only its text."""
    docs = read_documents(spark, data_dir)
    scored_df = train_quality_model(spark, docs, data_dir).classify(docs)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "length(token_bytes) DIV 4 AS n_tokens",
        "sha2(token_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each one's offset, token count and token id checksum."""
    output_dir = scratch_folder(spark, "token-files")
    token_files.write_token_files(
        read_documents(spark, data_dir), output_dir, END_OF_DOCUMENT_ID
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_bytes) AS ids_crc32"
    )


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Count the tokens in ``docs`` and pack them into sequences of the default lengths."""
    return packing.pack_sequences(
        docs.select("doc_id", token_count(spark).alias("n_tokens"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and position assigned to each document chunk."""
    return pack_documents(spark, read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    return simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words in duplicate passages and a digest of the remaining words."""
    deduplicated_df = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    # The pattern skips single spaces, which make up most of the whitespace and need no replacement.
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and report the number removed per document."""
    return remove_similar_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, the smallest id in its component, and whether it is kept."""
    return find_near_duplicate_vectors(read_export(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, find its ten nearest neighbours among all other vectors."""
    vectors = read_export(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
