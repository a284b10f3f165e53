"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. Its output
is written as Parquet to shared storage and read back by the next stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.frames import to_keyed_documents, original_columns
from deedflow.llm.line_dedup import remove_similar_lines
from deedflow.llm.queries import pack_documents, train_quality_model, read_documents
from deedflow.llm.simhash import drop_near_duplicates
from deedflow.llm.substring_dedup import remove_repeats
from deedflow.storage.scratch import write_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop every document it rejects."""
    return train_quality_model(spark, docs, sf_dir).accepted(docs)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents whose lines were all removed."""
    return _apply_text_edit(
        docs, remove_similar_lines, keep="n_lines_removed < greatest(n_lines, 1)"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping the first document in each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier passages and drop documents whose words were all removed."""
    return _apply_text_edit(
        docs, remove_repeats, keep="n_removed < greatest(n_words, 1)"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of the remaining documents into training sequences."""
    return pack_documents(spark, docs)


def _apply_text_edit(
    docs: DataFrame, edit_fn: Callable[..., DataFrame], keep: str
) -> DataFrame:
    """Apply ``edit_fn`` and filter its output by the ``keep`` predicate. Only ``text`` and ``n_chars`` change."""
    edited_df = edit_fn(
        to_keyed_documents(docs, "doc_id", "text"), id_col="doc"
    ).filter(keep)
    result = edited_df.select(*original_columns(docs.columns, "text"))
    return (
        result.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else result
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_similar_lines),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), name)
    return docs
