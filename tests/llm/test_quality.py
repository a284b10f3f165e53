"""Tests for the subword quality classifier: held-out accuracy and edge-case input."""

import random
import zlib

import numpy as np
import pytest

from deedflow.llm import quality, queries
from deedflow.session import create_local_dataframe
from deedflow.sources.exports import read_export
from tests.helpers import assert_rows_equal, to_row_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

EXAMPLES_SCHEMA = "text STRING, label INT"
SMALL_TRAINING_CONFIG = quality.TrainingConfig(
    rows_per_shard=40, min_steps_per_pass=300
)


def generate_labelled_examples(seed, count):
    """Generate synthetic examples: clean text labelled 1 and text corrupted with symbols labelled 0."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randrange(20, 80)) for _ in range(count)]
    return [
        (text, 1) if n % 4 else (text.replace(" ", "### "), 0)
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_examples(7, 120),
        (None, 0),
        ("no label", None),
        ("other label", 5),
    ]
    return quality.train(
        with_clashing_columns(documents(spark, rows, EXAMPLES_SCHEMA), "draw"),
        training=SMALL_TRAINING_CONFIG,
    )


def test_shard_averaged_model_classifies_unseen_texts(spark, model):
    scored = model.classify(
        documents(spark, generate_labelled_examples(8, 100), EXAMPLES_SCHEMA)
    )
    assert scored.filter("predicted != label").count() == 0
    assert model.accepted(scored).count() == 75


def test_training_is_invariant_to_partitioning_and_duplicates(spark, model):
    rows = [
        (None, 0),
        *generate_labelled_examples(7, 120)[::-1],
        *generate_labelled_examples(7, 5),
    ]
    retrained = quality.train(
        documents(spark, rows, EXAMPLES_SCHEMA, 7), training=SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_edge_case_scores_are_stable_across_partitioning_and_model_reload(
    spark, model, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (50, generate_text(random.Random(9), 200_000)),
    ]
    docs = with_clashing_columns(
        documents(spark, rows, partitions=1), "score", "predicted"
    )
    scored = model.classify(docs)
    assert scored.columns == docs.columns
    scores = dict(to_row_tuples(scored.select("doc_id", "score")))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] == scores[2] and scores[3] == scores[None]

    model.save(spark, str(tmp_path / "model"))
    loaded = quality.QualityModel.load(spark, str(tmp_path / "model"))
    assert_rows_equal(
        loaded.classify(documents(spark, rows, partitions=8)).select("doc_id", "score"),
        scores.items(),
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(10)
    text = (
        generate_text(rng, 20_000)
        + " "
        + generate_text(rng, 100_000).replace(" ", "### ")
    )
    assert model.accepted(documents(spark, [(1, text)])).count() == 0


def test_handles_empty_and_single_class_training_sets(spark):
    docs = documents(spark, [(1, "w1 w2"), (2, None)])
    untrained = quality.train(documents(spark, [], EXAMPLES_SCHEMA))
    assert_rows_equal(
        untrained.classify(docs).select("score", "predicted"), [(0.5, 1), (0.5, 1)]
    )
    assert untrained.classify(documents(spark, [])).count() == 0
    assert (
        quality.train(
            documents(spark, [("w1 w2 w3", 0)], EXAMPLES_SCHEMA),
            training=SMALL_TRAINING_CONFIG,
        )
        .accepted(docs)
        .count()
        == 0
    )


def test_sampling_drops_null_duplicate_and_conflicting_labels(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")])
    labels = create_local_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (9, 0)],
        "doc_id LONG, good INT",
    )
    assert_rows_equal(quality.sample_labelled_texts(docs, labels, "good"), [("a", 1)])


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    labels = read_export(spark, data_dir, "labels")
    true_labels = dict(to_row_tuples(labels.select("doc_id", "quality")))
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9

    read_export(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels.filter(~queries.held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), map(tuple, scores))
