"""Test that token files round-trip exactly and can be memory-mapped with NumPy."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from deedflow.errors import MissingTableError
from deedflow.llm import queries
from deedflow.llm.token_files import TokenShard, read_token_files, write_token_files
from deedflow.sources.exports import read_export
from tests.helpers import assert_rows_equal, to_row_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_tokenizer_path,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "name, end_id, token_type",
    [("word_bpe_49k.json", 1, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_shards_contain_all_documents_in_id_order(
    spark, tmp_path, name, end_id, token_type
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    corpus_dir = tmp_path / "a corpus [1]"
    rows = [
        (None, "no id"),
        (-5, generate_text(random.Random(3), 50_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (40, "twice"),
        (40, "twice"),
    ]
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "name", "n_tokens")
    manifest = (
        write_token_files(docs_df, str(corpus_dir), end_id, get_tokenizer_path(name))
        .orderBy("shard")
        .collect()
    )

    assert len(manifest) > 1 and {entry.token_type for entry in manifest} == {
        token_type
    }
    memmaps = [
        np.memmap(corpus_dir / "shards" / f"{entry.name}.tokens", token_type, "r")
        for entry in manifest
    ]
    assert np.concatenate(memmaps).tolist() == [
        token for ids in expected for token in ids
    ]
    with TokenShard(
        f"file:{corpus_dir}/shards", manifest[-1].name, token_type
    ) as shard:
        assert shard.document(0).tolist() == expected[manifest[-1].doc_base]

    # Orphaned files from a failed attempt are not in the manifest, so the reader ignores them.
    (corpus_dir / "shards" / "000000-abandoned.tokens").write_bytes(b"\0\0")
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    assert_rows_equal(
        read_token_files(spark, str(corpus_dir)),
        [
            (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
            for row, offset, ids in zip(rows, offsets, expected)
        ],
    )


def test_empty_input_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    with pytest.raises(MissingTableError):
        read_token_files(spark, str(tmp_path))
    assert write_token_files(documents(spark, []), str(tmp_path), 1).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "text")]), str(tmp_path), 1)


def test_token_file_index_matches_reference_tokenizer(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    offset = 0
    for doc_id, text in sorted(
        to_row_tuples(
            read_export(spark, tiny_dir, "documents").select("doc_id", "text")
        )
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    assert_rows_equal(queries.token_file_index(spark, tiny_dir), expected)
