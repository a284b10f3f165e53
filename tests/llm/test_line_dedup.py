"""Tests for the line similarity join against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from deedflow.llm import frames, line_dedup, queries
from deedflow.llm.line_dedup import remove_similar_lines
from deedflow.operators import joins
from deedflow.session import create_local_dataframe
from deedflow.sources.exports import read_export
from tests.helpers import (
    assert_rows_equal,
    executed_plan,
    to_row_tuples,
    collect_shuffle_metrics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    words_of,
)


def reference_line_dedup(rows, threshold=Fraction(4, 5)):
    numerator, denominator = threshold.as_integer_ratio()
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, retained_lines = (text or "").split("\n"), []
        for line in lines:
            words = frozenset(words_of(line))
            candidates = (
                other
                for other in seen
                if len(other) * denominator >= len(words) * numerator
            )
            if not words or all(
                len(words & other) * denominator < len(words | other) * numerator
                for other in candidates
            ):
                retained_lines.append(line)
            seen.add(words)
        n_lines = sum(bool(words_of(line)) for line in lines)
        result.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                n_lines,
                len(lines) - len(retained_lines),
            )
        )
    return result


def generate_near_duplicate_lines(rng, count):
    """Generate lines of varying length, plus variants with a fraction of their words dropped or added."""
    lines = [
        generate_text(rng, size, 10**6)
        for size in (1, 2, 4, 5, 9, 10, 30, 70, 85, 200, 400, 900)
    ]
    while len(lines) < count:
        words = list(dict.fromkeys(rng.choice(lines).split()))
        sampled_words = rng.sample(
            words, len(words) - rng.randrange(len(words) // 5 + 1)
        )
        lines.append(
            " ".join(
                [
                    *sampled_words,
                    *generate_text(
                        rng, rng.randrange(len(words) // 5 + 2), 10**6
                    ).split(),
                ]
            )
        )
    return rng.sample(lines, count)


@pytest.mark.parametrize("threshold, common", [(0.8, 32), (0.8, 8), (0.55, 32)])
def test_matches_reference_near_threshold_with_skew(
    spark, monkeypatch, threshold, common
):
    monkeypatch.setattr(line_dedup, "_COMMON", common)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    rng = random.Random(common)
    frequent_line = generate_text(rng, 12)
    lines = generate_near_duplicate_lines(rng, 600)
    texts = [
        "\n".join(
            [
                *lines[n : n + 2],
                "",
                replace_random_words(rng, frequent_line, n % 3),
                generate_text(rng, 4, 9),
            ]
        )
        for n in range(0, 600, 2)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -7))
    expected = reference_line_dedup(rows, Fraction(str(threshold)))
    assert_rows_equal(
        remove_similar_lines(documents(spark, rows), threshold, rarity_bits=12),
        expected,
    )


def test_handles_edge_case_rows_without_python_udfs(spark, monkeypatch):
    steps, materialize = [], frames.materialize
    monkeypatch.setattr(
        frames, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    long_text = "\n".join(f"line{n % 9000}" for n in range(10_000))
    rows = [
        *[(1, "a b c d\r\n\nd c b a e")] * 2,
        (None, "a b c d"),
        (2, "a b c\na b c d"),
        (3, long_text),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (4, "p q\nr"), (4, "p q\ns")]),
        "line",
        "mask",
        "n_lines",
    )
    result = remove_similar_lines(docs)
    assert result.columns == [*docs.columns, "n_lines_removed"]
    expected = [
        (1, "a b c d\r\n", 1),
        (1, "a b c d\r\n", 1),
        (None, "a b c d", 0),
        (2, "a b c", 1),
    ]
    assert_rows_equal(
        result.where("doc_id IS DISTINCT FROM 4").select(
            "doc_id", "text", "n_lines_removed"
        ),
        [*expected, (3, "\n".join(long_text.split()[:9000]), 1000)],
    )
    assert_rows_equal(
        result.where("doc_id = 4").select("n_lines_removed", "mask"),
        [(0, "mask"), (1, "mask")],
    )
    for df in [*steps, result]:
        assert not any(
            keyword in executed_plan(df) for keyword in ("Python", "Pandas", "Arrow")
        )


def test_plan_uses_frequency_table_subquery_and_reuses_postings_shuffle(
    spark, monkeypatch
):
    steps, materialize = [], frames.materialize
    monkeypatch.setattr(
        frames, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    remove_similar_lines(
        documents(spark, [(1, "a b c d e"), (2, "a b c d")]), rarity_bits=8
    )
    ordering_plan, candidate_plan = map(executed_plan, steps[1:3])
    assert "Subquery" in ordering_plan and "AS rarity" not in ordering_plan
    assert "ReusedExchange" in candidate_plan


def test_verification_shuffles_only_candidate_texts(spark):
    texts = spark.range(2000).selectExpr(
        "id AS doc", "0 AS variant", "concat('word', id) AS text"
    )
    words = line_dedup._get_line_words(
        texts, spark.range(0, 2000, 100).selectExpr("id AS doc", "0L AS line")
    )
    assert (
        20
        <= sum(
            shuffle.rows
            for shuffle in collect_shuffle_metrics(words)
            if "text" in shuffle.columns
        )
        < 200
    )
    assert_rows_equal(
        words, [(doc_id, 0, [f"word{doc_id}"]) for doc_id in range(0, 2000, 100)]
    )


@pytest.mark.parametrize(
    "above, below, classed", [(4, 5, True), (3, 4, True), (1, 1, True), (11, 20, False)]
)
def test_frequent_token_joins_only_lines_of_similar_size(spark, above, below, classed):
    filters = line_dedup._SimilarityFilters(above, below)
    lines = spark.range(1, 200).selectExpr("id AS doc", "0L AS line", "int(id) AS size")
    prefix = f"array_repeat({line_dedup._FREQUENT << 56}L, {filters.prefix_length()}) AS prefix"
    postings = line_dedup._build_postings(
        lines.selectExpr("*", prefix, *[f"0L AS bits{n}" for n in range(4)])
    )

    def count_join_pairs(df, join_key):
        joined = df.alias("this").join(df.alias("other"), join_key)
        candidates = joined.where(filters.may_match()).select(
            "this.doc", "this.after", "other.doc", "other.after"
        )
        return joined.count(), candidates.distinct().count()

    n_token_pairs, n_token_candidates = count_join_pairs(postings, "token")
    n_cell_pairs, n_cell_candidates = count_join_pairs(
        line_dedup._assign_cells(postings, filters), "cell"
    )
    assert n_cell_candidates == n_token_candidates
    assert n_cell_pairs < n_token_pairs if classed else n_cell_pairs == n_token_pairs


def test_matches_reference_near_threshold_when_all_words_are_frequent(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_FREQUENT", 0)
    rng = random.Random(5)
    separators = [" ", "  ", "\t", "\x0b", " \x0c", "\r"]
    rows = list(
        enumerate(
            rng.choice(separators).join(line.split())
            for line in generate_near_duplicate_lines(rng, 600)
        )
    )
    assert_rows_equal(
        remove_similar_lines(documents(spark, rows), rarity_bits=12),
        reference_line_dedup(rows),
    )


def test_builds_dense_frequency_table_without_union_in_word_count(spark, monkeypatch):
    steps, materialize = [], frames.materialize
    monkeypatch.setattr(
        frames, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    table = line_dedup._build_frequency_table(documents(spark, [(1, "a a\tb\n a")]), 10)
    buckets = [line_dedup._bucket(F.xxhash64(F.lit(word)), 10) for word in "ab"]
    frequency_levels, bucket_a, bucket_b = (
        spark.range(1).select(table, *buckets).first()
    )
    assert frequency_levels == [
        {bucket_a: 4, bucket_b: 2}.get(bucket, 0) for bucket in range(1024)
    ]
    assert "Union" not in executed_plan(steps[0])


def test_each_token_flips_one_bitmap_bit(spark):
    rng = random.Random(3)
    unroll_limit = line_dedup._UNROLLED_WORDS
    rows = [
        (size, [rng.getrandbits(62) for _ in range(size)])
        for size in (1, unroll_limit - 1, unroll_limit, unroll_limit + 1, 500)
    ]

    def compute_bitmap(tokens, mask):
        bits = reduce(
            xor, [1 << (token & 63) for token in tokens if token & mask == mask], 0
        )
        return int.from_bytes(bits.to_bytes(8), signed=True)

    lines = create_local_dataframe(spark, rows, "size INT, tokens ARRAY<BIGINT>")
    assert_rows_equal(
        line_dedup._with_bitmaps(lines).select("size", "bits0", "bits3"),
        [
            (
                size,
                compute_bitmap(tokens, 0),
                compute_bitmap(tokens, 192) if size > 160 else None,
            )
            for size, tokens in rows
        ],
    )


def test_half_bitmap_includes_all_tokens_matching_its_mask(spark):
    rng = random.Random(4)
    rows = [
        (size, [rng.getrandbits(62) for _ in range(size)]) for size in range(1, 170)
    ]

    def compute_bitmap(tokens):
        return int.from_bytes(
            reduce(xor, [1 << (token & 63) for token in tokens], 0).to_bytes(8),
            signed=True,
        )

    lines = create_local_dataframe(spark, rows, "size INT, tokens ARRAY<BIGINT>")
    assert_rows_equal(
        line_dedup._with_bitmaps(lines).select("size", "bits0", "bits1"),
        [
            (
                size,
                compute_bitmap(tokens),
                compute_bitmap(t for t in tokens if t & 64) if size > 72 else None,
            )
            for size, tokens in rows
        ],
    )


def test_unmatched_lines_are_shuffled_only_as_narrow_rows(spark, monkeypatch):
    steps, materialize = [], frames.materialize
    monkeypatch.setattr(
        frames, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    rows = [
        (doc_id, " ".join(f"w{doc_id}x{n}" for n in range(40)))
        for doc_id in range(1000)
    ]
    near_duplicates = [(1000 + doc_id, f"{text} more") for doc_id, text in rows[:10]]
    result = remove_similar_lines(
        documents(spark, [*rows, *near_duplicates]), rarity_bits=12
    )
    assert_rows_equal(
        result.where("n_lines_removed = 1").select("doc_id"),
        [(doc_id,) for doc_id, _ in near_duplicates],
    )
    token_shuffles = [
        shuffle
        for step in steps
        for shuffle in collect_shuffle_metrics(step.select("*"))
        if shuffle.rows > 5000
    ]
    assert len(token_shuffles) == 1
    assert token_shuffles[0].size <= 40 * token_shuffles[0].rows


def test_retains_sparse_unique_lines_in_long_document(spark):
    unique_positions = {70, 127, 128, 191, 448}
    text = "\n".join(
        f"new{n}" if n in unique_positions else "\t" if n % 50 == 0 else "a b c d e"
        for n in range(600)
    )
    rows = [(1, "a b c d"), (2, text), (3, text), (4, None)]
    assert_rows_equal(
        remove_similar_lines(documents(spark, rows), rarity_bits=8),
        reference_line_dedup(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).count() == 0


def test_matches_reference_on_sample_documents(spark, tiny_dir):
    rows = to_row_tuples(
        read_export(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    assert_rows_equal(
        queries.distinct_lines(spark, tiny_dir), reference_line_dedup(rows)
    )
