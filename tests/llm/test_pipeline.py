"""Tests that each corpus pipeline stage removes its injected defects and leaves clean documents unchanged."""

import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from deedflow.sources.exports import read_export
from deedflow.storage.scratch import write_scratch
from tests.helpers import to_row_tuples
from tests.llm.corpora import (
    documents,
    get_tokenizer_path,
    with_clashing_columns,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def test_each_stage_produces_expected_output(spark, tiny_dir):
    sample_rows = to_row_tuples(read_export(spark, tiny_dir, "documents"))
    high_quality_ids = {
        doc_id
        for doc_id, quality in to_row_tuples(
            read_export(spark, tiny_dir, "labels").select("doc_id", "quality")
        )
        if quality
    }
    vocabulary = [
        word
        for row in sample_rows
        if row[0] in high_quality_ids
        for word in words_of(row[1])
    ]
    rng = random.Random(11)

    def generate_line(length):
        return " ".join(rng.choices(vocabulary, k=length))

    # Synthetic documents: clean, corrupted, near-duplicate line, reflowed copy, repeated passage, exact duplicate.
    lines = [generate_line(60) for _ in range(6)]
    injected_texts = {
        1000: "\n".join(lines),
        1001: generate_line(200).upper().replace(" ", "!! "),
        1002: f"{(unique_line := generate_line(80))}\n{lines[0]} more",
        1003: " ".join(lines),
        1004: f"{(prefix := generate_line(70))} {lines[1]} {(suffix := generate_line(70))}",
        1005: "\n".join(lines),
    }
    rows = [
        *sample_rows,
        *[
            (doc_id, text, "en", "made-up", len(text))
            for doc_id, text in injected_texts.items()
        ],
        (None,) * 5,
    ]
    docs = with_clashing_columns(
        documents(spark, rows, DOCUMENTS_SCHEMA), "score", "n_words", "n_lines"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_scratch(stage(spark, docs, tiny_dir), name)
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text) OR n_words != 'n_words'").isEmpty()
        )
        stage_outputs.append(
            dict(to_row_tuples(docs.filter("doc_id >= 1000").select("doc_id", "text")))
        )

    assert stage_outputs[0] == {
        doc_id: text for doc_id, text in injected_texts.items() if doc_id != 1001
    }
    assert stage_outputs[1] == {
        1000: injected_texts[1000],
        1002: unique_line,
        1003: injected_texts[1003],
        1004: injected_texts[1004],
    }
    assert stage_outputs[2] == {
        1000: injected_texts[1000],
        1002: unique_line,
        1004: injected_texts[1004],
    }
    assert stage_outputs[3] == {
        1000: injected_texts[1000],
        1002: unique_line,
        1004: f"{prefix} {suffix}",
    }

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokens_by_doc = Counter()
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir)
        .filter("doc_id >= 1000")
        .collect()
    ):
        tokens_by_doc[piece.doc_id] += piece.n_tokens
    assert tokens_by_doc == {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in stage_outputs[3].items()
    }


def test_empty_input_returns_no_rows(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        read_export(spark, tiny_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
