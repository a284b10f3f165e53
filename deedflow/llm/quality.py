"""A document classifier using learned subword embeddings (based on Joulin et al., "Bag of Tricks", 2017).

Words, word bigrams and each word's character n-grams are hashed into an embedding table. A document
is represented by the mean of its embeddings, which a softmax layer maps to class probabilities.

Training uses stochastic gradient descent (SGD) in numpy. A bounded sample of the labelled rows is
partitioned into shards, each shard is trained in a task, and the shard models are averaged after
every pass. Scoring reads each full text once and needs no shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.arrays import (
    hash_pairs,
    segment_sums,
    filter_offsets,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    text_slices,
)
from deedflow.llm.frames import (
    apply_to_groups,
    quoted_col,
    checkpoint_and_clean_shuffle,
    text_udf,
    sanitize_text,
)
from deedflow.llm.words import hash_texts, split_words
from deedflow.session import create_local_dataframe
from deedflow.storage.paths import escape_glob

# Reserved embedding rows outside the hash range: an end-of-document marker, so empty and short
# documents have a vector, and a shared bigram for any word that is immediately repeated.
_END, _STUTTER, _RESERVED = 0, 1, 2
_TRAINING_CHUNK_BYTES = 256 << 10
_SCORING_CHUNK_BYTES = 1 << 20
# Shard models are averaged in chunks on the executors, so the driver only collects one model.
_NUM_MODEL_CHUNKS = 4
_MODEL_CHUNK_SCHEMA = "shard LONG, piece LONG, weights BINARY"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings for mapping text to rows of the embedding table."""

    buckets: int = 1 << 17
    shortest_gram: int = 2
    longest_gram: int = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows`` labelled rows are used, sampled by a hash of their text."""

    max_rows: int = 12_000
    rows_per_shard: int = 1_000
    dimensions: int = 8
    passes: int = 2
    epochs_per_pass: int = 2
    min_steps_per_pass: int = 1_500
    learning_rate: float = 0.5
    seed: int = 7


class _FeatureBags(NamedTuple):
    """Hashed features for a batch of texts. Subword features are stored once per distinct word."""

    subwords: np.ndarray
    subword_offsets: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    word_offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of features in each text."""
        return (
            segment_sums(
                np.diff(self.subword_offsets)[self.words] + 1, self.word_offsets
            )
            + 1
        )


def _extract_feature_bags(texts: pa.Array, features: FeatureConfig) -> _FeatureBags:
    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (
            ((hashes >> 32) * np.uint64(features.buckets - _RESERVED)) >> 32
        ).astype(np.int32) + _RESERVED

    words = split_words(texts)
    vocabulary, word_ids = words.coded()
    word_hashes = hash_texts(vocabulary)

    # Spaces mark word boundaries. Column 0 holds the whole word, followed by one column per n-gram length.
    code_points = np.frombuffer(
        "".join(f" {word} " for word in vocabulary.to_pylist()).encode("utf-32-le"),
        "<u4",
    )
    offsets = counts_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 2)
    remaining_chars = offsets[1:][parent_indices(offsets)] - np.arange(len(code_points))
    bucket_ids = np.full(
        (len(code_points), features.longest_gram - features.shortest_gram + 2),
        -1,
        np.int32,
    )
    bucket_ids[offsets[:-1], 0] = to_buckets(word_hashes)
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for length in range(1, features.longest_gram + 1):
        ngram_hashes = hash_pairs(ngram_hashes, np.roll(code_points, 1 - length))
        if length >= features.shortest_gram:
            bucket_ids[:, length - features.shortest_gram + 1] = np.where(
                remaining_chars >= length, to_buckets(ngram_hashes), -1
            )
    is_valid = bucket_ids.ravel() >= 0

    current_hashes = word_hashes[word_ids]
    previous_hashes = np.roll(current_hashes, 1)
    previous_hashes[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
    bigrams = np.where(
        previous_hashes == current_hashes,
        _STUTTER,
        to_buckets(hash_pairs(previous_hashes, current_hashes)),
    )
    return _FeatureBags(
        bucket_ids.ravel()[is_valid],
        filter_offsets(is_valid, offsets * bucket_ids.shape[1]),
        word_ids,
        bigrams,
        words.offsets,
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with one embedding per hash bucket and softmax weights for labels 0 and 1."""

    features: FeatureConfig
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability of label 1 for each full text. Null texts are scored as empty strings."""
        features = self.features
        # Mean pooling and the output layer are linear, so each bucket's logit for label 1 can be precomputed.
        broadcast_logits = spark.sparkContext.broadcast(
            (self.embeddings @ (self.output[1] - self.output[0])).astype(np.float64)
        )

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            bucket_logits = broadcast_logits.value
            bags = _extract_feature_bags(texts, features)
            word_logits = (
                segment_sums(bucket_logits[bags.subwords], bags.subword_offsets)[
                    bags.words
                ]
                + bucket_logits[bags.pairs]
            )
            margins = (
                segment_sums(word_logits, bags.word_offsets) + bucket_logits[_END]
            ) / bags.sizes()
            return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

        return text_udf(predict_probabilities, "double", _SCORING_CHUNK_BYTES)(
            sanitize_text(text_col)
        )

    def classify(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0). Identical texts get the same score."""
        scored = docs.withColumn("score", self.score(docs.sparkSession, text_col))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def accepted(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self.score(docs.sparkSession, text_col) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new Parquet dataset."""
        row = (asdict(self.features), self.embeddings.ravel(), self.output.ravel())
        schema = (
            "features MAP<STRING, INT>, embeddings ARRAY<FLOAT>, output ARRAY<FLOAT>"
        )
        create_local_dataframe(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        row = spark.read.parquet(escape_glob(path)).first()
        output_weights = np.array(row.output, np.float32).reshape(2, -1)
        return cls(
            FeatureConfig(**row.features),
            np.array(row.embeddings, np.float32).reshape(-1, output_weights.shape[1]),
            output_weights,
        )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = TrainingConfig.max_rows,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text, label`` for about ``max_rows`` labelled documents, or all of them if within that limit.

    Both tables are sampled by the same id hash before the join to minimize data movement. Null ids
    and labels are ignored, and documents with conflicting labels are excluded.
    """
    valid_labels = (
        labels.select(
            quoted_col(id_col).alias("id"),
            quoted_col(label_col).cast("int").alias("label"),
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sample_fraction = min(1.0, max_rows / max(valid_labels.count(), 1))
    is_sampled = F.pmod(
        F.xxhash64(F.col("id").cast("string")), F.lit(1 << 62)
    ) < sample_fraction * (1 << 62)
    # The limit is only a safety cap on the broadcast size; the sample is expected to be about half of it.
    sampled_labels = valid_labels.filter(is_sampled).orderBy("id").limit(2 * max_rows)
    sampled_texts = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text")
    ).filter(is_sampled)
    return sampled_texts.join(F.broadcast(sampled_labels), "id").select("text", "label")


def train(
    examples: DataFrame,
    label_col: str = "label",
    text_col: str = "text",
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a classifier on texts labelled 0 or 1. The result is deterministic regardless of input partitioning.

    Rows with any other label are ignored, null texts are treated as empty, and duplicate rows are
    dropped. With no rows, every score is 0.5; with a single class, that class is always predicted.
    """
    spark = examples.sparkSession
    labelled_texts = examples.select(
        sanitize_text(text_col).alias("text"),
        quoted_col(label_col).cast("int").alias("label"),
    )
    valid_examples = checkpoint_and_clean_shuffle(
        labelled_texts.filter("label IN (0, 1)").distinct()
    )
    num_examples = valid_examples.count()
    num_shards = math.ceil(
        min(num_examples, training.max_rows) / training.rows_per_shard
    )
    rng = np.random.default_rng(training.seed)
    embeddings = (
        rng.uniform(-1, 1, (features.buckets, training.dimensions)).astype(np.float32)
        / training.dimensions
    )
    output_weights = np.zeros((2, training.dimensions), np.float32)
    if not num_examples:
        return QualityModel(features, embeddings, output_weights)

    sample = (
        valid_examples.selectExpr(
            "*",
            f"pmod(xxhash64(text, label), {1 << 62}) AS draw",
            f"draw % {num_shards} AS shard",
        )
        .filter(
            F.col("draw") < min(1.0, 1.2 * training.max_rows / num_examples) * (1 << 62)
        )
        .select("shard", "draw", "text", "label")
    )
    max_shard_rows = (
        num_examples
        if num_examples <= training.max_rows
        else training.max_rows // num_shards
    )
    for pass_index in range(training.passes):
        broadcast_weights = spark.sparkContext.broadcast((embeddings, output_weights))

        def fit_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("draw")[:max_shard_rows].combine_chunks()
            texts = table["text"].chunk(0)
            labels = table["label"].to_numpy()
            fitted_weights = _run_sgd_epoch(
                *map(np.copy, broadcast_weights.value),
                _build_examples(texts, features),
                labels,
                training,
                pass_index,
            )
            chunks = np.array_split(
                np.concatenate(fitted_weights).ravel(), _NUM_MODEL_CHUNKS
            )
            return _serialize_weights(
                table["shard"][0].as_py(), range(_NUM_MODEL_CHUNKS), chunks
            )

        shard_models = apply_to_groups(
            sample, ["shard"], fit_shard, _MODEL_CHUNK_SCHEMA
        )
        averaged_chunks = (
            apply_to_groups(
                shard_models, ["piece"], _average_model_chunk, _MODEL_CHUNK_SCHEMA
            )
            .toArrow()
            .sort_by("piece")
        )
        embeddings, output_weights = np.split(
            np.concatenate(_deserialize_weights(averaged_chunks)).reshape(
                -1, training.dimensions
            ),
            [-2],
        )
        broadcast_weights.destroy()
    return QualityModel(features, embeddings, output_weights)


def _serialize_weights(
    shard: int, chunk_ids: Sequence[int], weights: Sequence[np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "shard": [shard] * len(chunk_ids),
            "piece": chunk_ids,
            "weights": [w.tobytes() for w in weights],
        }
    )


def _deserialize_weights(chunks: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(buffer, np.float32) for buffer in chunks["weights"].to_pylist()
    ]


def _average_model_chunk(versions: pa.Table) -> pa.Table:
    """Average one model chunk across all shards, summing in shard order for a deterministic result."""
    return _serialize_weights(
        0,
        [versions["piece"][0].as_py()],
        [np.mean(_deserialize_weights(versions.sort_by("shard")), axis=0)],
    )


def _build_examples(
    texts: pa.Array, features: FeatureConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    examples = []
    for batch in text_slices(texts, _TRAINING_CHUNK_BYTES):
        bags = _extract_feature_bags(texts[batch], features)
        subword_counts = np.diff(bags.subword_offsets)
        for start, stop in zip(bags.word_offsets, bags.word_offsets[1:]):
            word_ids = bags.words[start:stop]
            subwords = bags.subwords[
                concat_ranges(bags.subword_offsets[word_ids], subword_counts[word_ids])
            ]
            feature_ids = np.concatenate(
                [subwords, bags.pairs[start:stop], [_END]], dtype=np.int32
            )
            buckets, counts = np.unique(feature_ids, return_counts=True)
            examples.append((buckets, (counts / len(feature_ids)).astype(np.float32)))
    return examples


def _run_sgd_epoch(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    examples: list,
    labels: np.ndarray,
    training: TrainingConfig,
    pass_index: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one training pass of per-document SGD on cross-entropy loss, with linear learning rate decay."""
    rng = np.random.default_rng([training.seed, pass_index])
    num_epochs = max(
        training.epochs_per_pass, math.ceil(training.min_steps_per_pass / len(examples))
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(num_epochs)])
    # View each vector as a single element, which numpy gathers and scatters much faster than rows.
    embedding_view = embeddings.view(f"V{embeddings.strides[0]}").ravel()
    for step, example_index in enumerate(order):
        learning_rate = training.learning_rate * (
            1 - (pass_index + step / len(order)) / training.passes
        )
        buckets, frequencies = examples[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = output_weights @ hidden
        exp_logits = np.exp(logits - logits.max())
        grad_logits = exp_logits / exp_logits.sum()
        grad_logits[labels[example_index]] -= 1
        # Divide by the squared norm of the frequencies, so a step moves the mean embedding equally for short and long texts.
        vectors -= (frequencies * (learning_rate / (frequencies @ frequencies)))[
            :, None
        ] * (grad_logits @ output_weights)
        embedding_view[buckets] = vectors.view(embedding_view.dtype).ravel()
        output_weights -= (
            learning_rate / (1 + hidden @ hidden) * np.outer(grad_logits, hidden)
        )
    return embeddings, output_weights
