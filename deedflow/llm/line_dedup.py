"""Near-duplicate line removal using an exact set-similarity join in pure Spark SQL.

Each line is treated as a set of words. With words sorted rarest first, two similar lines must share
a prefix token (prefix filter), at positions that still allow enough overlap (positional filter),
and have similar sizes (length filter); see Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008. Parity bitmaps (Sandes et al., "Bitmap Filter", 2017) give a lower bound
on the number of differing words. The filters produce no false negatives, and Jaccard similarity is
verified on the original words.

One earlier match is enough to remove a line, so duplicate groups are never expanded into all pairs:

1. Deduplicate identical word sets, both map-side and after the shuffle, keeping the first line.
2. Use a semi-join on narrow rows to prune lines that pass the length and bitmap filters with no other
   line on any prefix token. This prunes most lines. Frequent tokens are partitioned by size class.
3. Use a second semi-join, with all filters, to keep only the postings that have a candidate match.
4. Verify each line against the first line of each remaining token. This resolves near-identical lines.
5. Compare only the remaining lines with all their earlier candidates, in a salted join.
"""

from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.frames import (
    DOCUMENT_KEY,
    to_keyed_documents,
    checkpoint_and_clean_shuffle,
    join_document_results,
    unpack_documents,
)
from deedflow.operators.joins import salted_join, with_bloom_filter_flag
from deedflow.operators.ordering import first_per_key

JACCARD_THRESHOLD = 0.8
# Hash bits used to bucket words for counting. Bounds the size of the frequency table sent to every task.
RARITY_BITS = 19

_OTHER_SPACES = "\t\x0b\x0c\r"
# Count eight buckets per row. The resulting 65,536 groups fit in Spark's fast aggregation hash map.
_SLOT_BITS = 3
# Rarity is 2 * log2(count), so higher means more frequent. At or above this value, one word can skew a task.
_COMMON = 32
# At or above this rarity, a word appears in enough prefixes that partitioning by size class pays off.
_FREQUENT = 16
# Growth ratio of the size classes, and the minimum threshold for using them (below it, too many postings span two).
_CLASS_RATIO, _CLASSES_FROM = 1.5, 0.75
# A long line would saturate a single 64-bit bitmap. For each (size, mask), longer lines get an extra bitmap of
# the words whose hash has the mask bits set. Together they bound the differences per half or quarter of the words.
_FINER_BITMAPS = [(72, 64), (160, 128), (160, 192)]
# Number of words per line added to the first two bitmaps through codegen. The rest use an interpreted lambda.
_UNROLLED_WORDS = 96
# Unrolled words are processed in groups of this size, so short lines can skip the later groups.
_UNROLLED_STEP = 16
# The prefix length and the required prefix overlap both grow by one per this many words.
_WORDS_PER_EXTRA = 128
_LINE_KEY = ["doc", "line"]


class _SimilarityFilters(NamedTuple):
    """SQL filters on two postings, ``this`` and ``other``, for a Jaccard threshold of ``above / below``."""

    above: int
    below: int

    def prefix_length(self) -> str:
        return f"int(size - {self.smallest_partner()} + {self._must_share('size')})"

    def smallest_partner(self) -> str:
        """Return SQL for the minimum candidate size allowed by the length filter."""
        return f"(size * {self.above}L + {self.below - 1}) DIV {self.below}"

    def largest_partner(self) -> str:
        """Return SQL for the positional filter's maximum size for candidates no longer than the posting's line."""
        return f"({self._must_share('size')} + after) * {self.above + self.below}L DIV {self.above} - size"

    def _must_share(self, size: str) -> str:
        return f"1 + {size} * {self.above}L DIV {self.below * _WORDS_PER_EXTRA}"

    def shared_prefix_words(self) -> str:
        return self._must_share("least(this.size, other.size)")

    def enough(self, overlap: str, total_size: str = "this.size + other.size") -> str:
        """Return SQL checking that ``overlap`` meets the threshold for two sets whose sizes sum to ``total_size``."""
        return f"({overlap}) * {self.above + self.below}L >= ({total_size}) * {self.above}L"

    def look_alike(self, this_size: str, other_size: str) -> str:
        """Return SQL applying the length filter and the first two bitmap filters to lines of the given sizes."""
        full_diff, half_diff = [f"(this.bits{n} ^ other.bits{n})" for n in range(2)]
        return f"""{self._differ_little([full_diff], f"{this_size} + {other_size}")}
            AND least({this_size}, {other_size}) * {self.below}L >= greatest({this_size}, {other_size}) * {self.above}L
            AND {self._differ_little([half_diff, f"{full_diff} ^ {half_diff}"], f"{this_size} + {other_size}")}"""

    def _differ_little(self, bitmap_diffs: list[str], total_size: str) -> str:
        """Return SQL checking that the threshold allows one differing word per set bit in ``bitmap_diffs``."""
        hamming_distance = " + ".join(f"bit_count({diff})" for diff in bitmap_diffs)
        return f"coalesce({hamming_distance}, 0) * {self.above + self.below}L <= ({total_size}) * {self.below - self.above}L"

    def may_match(self) -> Column:
        diff0, diff1, diff2, diff3 = [
            f"(this.bits{n} ^ other.bits{n})" for n in range(4)
        ]
        quarter_diffs = [
            diff3,
            f"{diff1} ^ {diff3}",
            f"{diff2} ^ {diff3}",
            f"{diff0} ^ {diff1} ^ {diff2} ^ {diff3}",
        ]
        return F.expr(f"""{self.look_alike("this.size", "other.size")}
            AND {self.enough(f"{self.shared_prefix_words()} + least(this.after, other.after)")}
            AND {self._differ_little(quarter_diffs, "this.size + other.size")}""")


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    rarity_bits: int = RARITY_BITS,
) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on line feeds and ordered by document id, then by position in the text. Matches are
    evaluated against the input, including lines that are removed. Every row is returned with its
    remaining text, ``n_lines`` (non-blank lines in the input) and ``n_lines_removed``.

    Blank lines and null texts are preserved. Rows with a null id are excluded from matching. Rows with
    the same id and text count as one document and get the same result; different texts that share an
    id are ordered by hash. ``rarity_bits`` only affects performance and should grow with the vocabulary.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    filters = _SimilarityFilters(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    keyed_docs = to_keyed_documents(docs, id_col, text_col)
    texts = keyed_docs.filter("doc IS NOT NULL").drop("rest")

    word_sets = checkpoint_and_clean_shuffle(
        _deduplicate_word_sets(texts, rarity_bits, filters).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    postings = checkpoint_and_clean_shuffle(
        _filter_candidate_postings(
            _build_postings(_find_candidate_sets(word_sets, filters)), filters
        )
    )
    line_words = checkpoint_and_clean_shuffle(_get_line_words(texts, postings))
    first_postings = first_per_key(postings, ["token"], "doc, line")
    initial_duplicates = checkpoint_and_clean_shuffle(
        _verify_candidates(
            _join_postings(postings.alias("this"), first_postings.alias("other")),
            line_words,
            filters,
        )
    )
    unmatched_postings = postings.join(initial_duplicates, _LINE_KEY, "left_anti")
    remaining_duplicates = _verify_candidates(
        _join_postings(postings.alias("other"), unmatched_postings.alias("this")),
        line_words,
        filters,
    )
    keep_masks = checkpoint_and_clean_shuffle(
        _build_line_masks(
            word_sets, without=initial_duplicates.union(remaining_duplicates)
        )
    )

    def should_keep_line(line: Column, line_number: Column) -> Column:
        return _is_mask_bit_set(line_number) | ~_has_word(line)

    split_docs = join_document_results(keyed_docs, keep_masks).withColumn(
        "lines", F.split("text", "\n")
    )
    is_eligible = F.col("doc").isNotNull() & F.col("text").isNotNull()
    result = split_docs.withColumn(
        "staying", F.filter("lines", should_keep_line)
    ).select(
        "rest",
        F.when(is_eligible, F.array_join("staying", "\n"))
        .otherwise(F.col("text"))
        .alias("text"),
        F.coalesce(F.array_size(F.filter("lines", _has_word)), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.when(is_eligible, F.size("lines") - F.size("staying"))
        .otherwise(0)
        .cast("long")
        .alias("n_lines_removed"),
    )
    return unpack_documents(
        result, docs.columns, text_col, ["n_lines", "n_lines_removed"]
    )


def _has_word(line: Column) -> Column:
    """Check whether ``line`` is non-blank. Most lines start with a word, so a byte comparison is the fast path."""
    return (line >= "!") | line.rlike(r"[^\x20\x09-\x0D]")


def _normalize_whitespace(text: str) -> Column:
    """Replace whitespace other than line feeds with spaces. Splitting on a literal is faster than on a regex."""
    # Spark searches binary values faster than strings.
    text_bytes = F.col(text).cast("binary")
    has_other_spaces = reduce(
        or_, [F.contains(text_bytes, F.lit(space.encode())) for space in _OTHER_SPACES]
    )
    return F.when(
        has_other_spaces, F.regexp_replace(text, f"[{_OTHER_SPACES}]", " ")
    ).otherwise(F.col(text))


def _split_lines() -> Column:
    """Split the ``text`` column into lines with normalized whitespace."""
    return F.split(_normalize_whitespace("text"), "\n")


def _bucket(word_hash: Column, num_bits: int) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - num_bits)


def _build_frequency_table(texts: DataFrame, num_bits: int) -> Column:
    """Build an array of log-scaled word counts across all documents, with one byte per hash bucket.

    Returned as a scalar subquery, so it is sent to tasks as one memory block and not inlined in every plan.
    """
    lines = texts.select(F.explode(_split_lines()).alias("content"))
    words = lines.select(F.explode(F.split("content", " ")).alias("word")).filter(
        "word != ''"
    )
    buckets = words.select(_bucket(F.xxhash64("word"), num_bits).alias("id"))
    num_slots = 1 << _SLOT_BITS
    bucket_slots = buckets.selectExpr(
        f"shiftright(id, {_SLOT_BITS}) AS block", f"id & {num_slots - 1} AS slot"
    )
    rarities_sql = ", ".join(
        f"tinyint(2 * log2(1 + count_if(slot = {slot})))" for slot in range(num_slots)
    )
    block_rarities = bucket_slots.groupBy("block").agg(
        F.expr(f"array({rarities_sql}) AS rarities")
    )
    # Fill in missing blocks after aggregating, so splitting and counting run in one loop without materializing word rows.
    all_blocks = texts.sparkSession.range(max((1 << num_bits) // num_slots, 1)).toDF(
        "block"
    )
    blocks = all_blocks.join(
        block_rarities.hint("shuffle_hash"), "block", "left"
    ).selectExpr(
        "block", f"coalesce(rarities, array_repeat(0Y, {num_slots})) AS rarities"
    )
    return checkpoint_and_clean_shuffle(
        blocks.selectExpr(
            "flatten(sort_array(collect_list(struct(block, rarities))).rarities)"
        )
    ).scalar()


def _explode_lines(texts: DataFrame, lines: Column) -> DataFrame:
    """Explode non-blank ``lines`` into ``doc, line, content`` rows. ``line`` packs the variant and line number."""
    exploded = texts.select(
        "doc", "variant", F.posexplode(lines).alias("number", "content")
    )
    return exploded.filter(_has_word(F.col("content"))).selectExpr(
        "doc", "shiftleft(bigint(variant), 32) + number AS line", "content"
    )


def _token_bit(token: str, mask: int) -> str:
    """Return SQL for the bitmap bit of ``token``, or 0 if the token is null or lacks any bit in ``mask``."""
    bit = f"shiftleft(1L, int({token} & 63))"
    return (
        f"IF({token} & {mask} = {mask}, {bit}, 0L)" if mask else f"coalesce({bit}, 0L)"
    )


def _folded_bitmap(tokens: str, mask: int) -> str:
    return (
        f"aggregate({tokens}, 0L, (bits, token) -> bits ^ {_token_bit('token', mask)})"
    )


def _unrolled_bitmap(mask: int) -> str:
    parts = []
    for start in range(0, _UNROLLED_WORDS, _UNROLLED_STEP):
        xor_sql = " ^ ".join(
            _token_bit(f"get(tokens, {start + n})", mask) for n in range(_UNROLLED_STEP)
        )
        parts.append(f"IF(size > {start}, {xor_sql}, 0L)")
    # Referencing ``tail`` twice prevents inlining. A slice passed directly to a lambda would box the whole array.
    return " ^ ".join(
        [*parts, f"IF(size(tail) > 0, {_folded_bitmap('tail', mask)}, 0L)"]
    )


def _with_bitmaps(lines: DataFrame) -> DataFrame:
    """Add ``bits0``, the parity bitmap of each line's ``tokens``, plus finer-grained bitmaps for long lines."""
    bitmaps = [_unrolled_bitmap(0)]
    for size, mask in _FINER_BITMAPS:
        bitmap_sql = (
            _unrolled_bitmap(mask)
            if size < _UNROLLED_WORDS
            else _folded_bitmap("tokens", mask)
        )
        bitmaps.append(f"IF(size > {size}, {bitmap_sql}, NULL)")
    lines_with_tail = lines.withColumn(
        "tail", F.slice("tokens", _UNROLLED_WORDS + 1, F.col("size"))
    )
    return lines_with_tail.withColumns(
        {f"bits{n}": F.expr(bitmap_sql) for n, bitmap_sql in enumerate(bitmaps)}
    ).drop("tail")


def _deduplicate_word_sets(
    texts: DataFrame, rarity_bits: int, filters: _SimilarityFilters
) -> DataFrame:
    """Return the first line for each word set, keyed by a 128-bit digest, with its size, prefix and bitmaps."""

    def build_sort_key(frequencies: Column, word_hash: Column) -> Column:
        rarity = frequencies[_bucket(word_hash, rarity_bits)].cast("long")
        key = F.shiftleft(rarity, 56).bitwiseOR(F.shiftrightunsigned(word_hash, 8))
        # Non-nullable elements let Spark sort the array as primitives.
        return F.coalesce(key, F.lit(0))

    frequency_table = _build_frequency_table(texts, rarity_bits)
    hashes = F.transform(F.split("content", " "), lambda word: F.xxhash64(word))
    sort_keys = F.transform(
        hashes, lambda word_hash: build_sort_key(F.col("rarity"), word_hash)
    )
    # Subqueries are not allowed in a lambda, but the optimizer inlines a column that is only referenced there.
    lines = _explode_lines(texts, _split_lines()).withColumn("rarity", frequency_table)
    # Lambda inputs are interpreted, so drop duplicate and empty tokens afterwards, where codegen applies.
    tokens = F.array_except(
        sort_keys, F.array(build_sort_key(frequency_table, F.xxhash64(F.lit(""))))
    )
    tokenized_lines = lines.select(*_LINE_KEY, F.sort_array(tokens).alias("tokens"))
    signatures = _with_bitmaps(
        tokenized_lines.withColumn("size", F.array_size("tokens"))
    ).selectExpr(
        *_LINE_KEY,
        "size",
        "xxhash64(tokens) AS digest",
        "xxhash64(size, tokens) AS second_digest",
        f"slice(tokens, 1, {filters.prefix_length()}) AS prefix",
        *[f"bits{n}" for n in range(4)],
    )
    return first_per_key(signatures, ["digest", "second_digest"], "doc, line").drop(
        "digest", "second_digest"
    )


def _build_postings(word_sets: DataFrame) -> DataFrame:
    """Return one posting per prefix ``token``, with the number of words that follow it in ``after``."""
    exploded = word_sets.select("*", F.posexplode("prefix").alias("position", "token"))
    columns = {
        "token": F.shiftright("token", 16),
        "after": F.expr("size - position - 1"),
    }
    return exploded.withColumns(columns).drop("prefix", "position")


def _assign_cells(postings: DataFrame, filters: _SimilarityFilters) -> DataFrame:
    """Replace ``token`` with the blocking key ``cell``. Any two postings that pass the filters share a cell.

    A cell is a token with a one-byte suffix. For frequent words, the suffix is the size class of the
    shorter line in a pair, and each posting is replicated to its one or two possible classes.
    """
    if filters.above / filters.below < _CLASSES_FROM:
        return postings.withColumn("cell", F.shiftleft("token", 8)).drop("token")
    size_bounds = (
        filters.smallest_partner(),
        f"least(size, {filters.largest_partner()})",
    )
    class_bounds = ", ".join(
        f"int(ln({size}) / ln({_CLASS_RATIO}))" for size in size_bounds
    )
    is_frequent = (
        f"shiftright(token, 40) >= {_FREQUENT} AND shiftright(token, 40) < {_COMMON}"
    )
    replicated = postings.selectExpr(
        "*", f"explode(IF({is_frequent}, sequence({class_bounds}), array(0))) AS class"
    )
    return replicated.withColumn("cell", F.expr("shiftleft(token, 8) | class")).drop(
        "token", "class"
    )


def _find_candidate_sets(
    word_sets: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return word sets that may have a match, allowing false positives. Requires a unique ``serial`` and drops it.

    The join has one row per prefix token and its cost grows with row width, so rows hold only four
    numbers. The cell hash and size are packed into one of them; hash collisions only add comparisons.
    Common words are excluded from the join, and lines with one in their prefix are always candidates.
    """
    cells = _assign_cells(
        _build_postings(word_sets).filter(F.shiftright("token", 40) < _COMMON), filters
    )
    narrow_postings = cells.selectExpr(
        "shiftleft(bigint(hash(cell)), 32) | size AS place", "serial", "bits0", "bits1"
    )
    passes_filters = filters.look_alike(
        "(this.place & 2147483647)", "(other.place & 2147483647)"
    )
    join_condition = f"shiftright(this.place, 32) = shiftright(other.place, 32) AND {passes_filters} AND this.serial != other.serial"
    matched_postings = narrow_postings.alias("this").join(
        narrow_postings.alias("other").hint("merge"),
        F.expr(join_condition),
        "left_semi",
    )
    candidate_ids = checkpoint_and_clean_shuffle(
        matched_postings.select("serial").distinct()
    )
    has_common_word = F.shiftright(F.element_at("prefix", -1), 56) >= _COMMON
    flagged = with_bloom_filter_flag(
        word_sets, candidate_ids, candidate_ids.count(), "likely"
    )
    return flagged.filter(F.col("likely") | has_common_word).drop("serial", "likely")


def _filter_candidate_postings(
    postings: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return postings that have a candidate, once per matching cell. Duplicates only add pairs to verify.

    To avoid skew, postings of common words are keyed by line, so they match themselves and always pass.
    The salted joins handle them later.
    """

    def is_common_word(side: str) -> Column:
        return F.shiftright(f"{side}.cell", 48) >= _COMMON

    def build_join_key(side: str) -> Column:
        return F.when(
            is_common_word(side), F.xxhash64(f"{side}.doc", f"{side}.line")
        ).otherwise(F.col(f"{side}.cell"))

    is_different_line = F.expr("this.doc != other.doc OR this.line != other.line")
    join_condition = (build_join_key("this") == build_join_key("other")) & (
        filters.may_match() & is_different_line | is_common_word("this")
    )
    cells = _assign_cells(postings, filters)
    # No columns are renamed, so both sides have the same plan and Spark reuses the shuffle exchange.
    matched_postings = cells.alias("this").join(
        cells.alias("other").hint("merge"), join_condition, "left_semi"
    )
    return matched_postings.withColumn("token", F.shiftright("cell", 8)).drop("cell")


def _build_line_masks(lines: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """Build a per-document ``mask`` of 64-bit blocks, with a bit set for each of ``lines`` not in ``without``.

    Map-side aggregation is skipped: a document's rows are spread across partitions and bounded by its word count.
    """
    position_exprs = (
        "doc",
        "int(shiftright(line, 32)) AS variant",
        "int(line & 2147483647) AS number",
    )
    line_flags = lines.selectExpr(*position_exprs, "true AS wanted")
    if without is not None:
        line_flags = line_flags.union(without.selectExpr(*position_exprs, "false"))
    bit = "shiftleft(1L, number & 63)"
    block_bits = F.expr(
        f"bit_or(IF(wanted, {bit}, 0L)) & ~bit_or(IF(wanted, 0L, {bit})) AS bits"
    )
    blocks = (
        line_flags.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, F.shiftright("number", 6).alias("block"))
        .agg(block_bits)
    )
    doc_blocks = blocks.groupBy(*DOCUMENT_KEY).agg(
        F.expr("sort_array(collect_list(struct(block, bits))) AS blocks")
    )
    gap = "this.block - IF(n = 0, 0, blocks[n - 1].block + 1)"
    mask = f"flatten(transform(blocks, (this, n) -> array_append(array_repeat(0L, {gap}), this.bits)))"
    return doc_blocks.selectExpr("doc", "variant", f"{mask} AS mask")


def _is_mask_bit_set(line_number: Column) -> Column:
    """Check whether the bit for ``line_number`` is set in ``mask``. Returns null past the end of the mask."""
    return (
        F.bit_get(
            F.get("mask", F.shiftright(line_number, 6)), line_number.bitwiseAND(63)
        )
        == 1
    )


def _get_line_words(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``doc, line, words`` for the ``lines`` to verify. A Bloom filter avoids shuffling most other texts."""
    candidate_texts = with_bloom_filter_flag(
        texts, lines.select("doc"), lines.count(), "likely"
    ).filter("likely")
    texts_with_masks = candidate_texts.join(
        _build_line_masks(lines).hint("shuffle_hash"), ["doc", "variant"]
    )
    masked_lines = F.transform(
        _split_lines(),
        lambda line, line_number: F.when(_is_mask_bit_set(line_number), line),
    )
    candidate_lines = _explode_lines(texts_with_masks, masked_lines).dropDuplicates(
        _LINE_KEY
    )
    return candidate_lines.select(
        *_LINE_KEY,
        F.array_except(F.split("content", " "), F.array(F.lit(""))).alias("words"),
    )


def _join_postings(skewed_postings: DataFrame, lookup_postings: DataFrame) -> DataFrame:
    return salted_join(
        skewed_postings,
        lookup_postings.hint("merge"),
        "token",
        "inner",
        spread_by="doc, line",
    )


def _verify_candidates(
    joined_postings: DataFrame, line_words: DataFrame, filters: _SimilarityFilters
) -> DataFrame:
    """Return the keys of lines that meet the threshold with an earlier ``other`` line in ``joined_postings``."""
    is_earlier = F.expr(
        "other.doc < this.doc OR other.doc = this.doc AND other.line < this.line"
    )
    pair_columns = (
        "this.doc",
        "this.line",
        "other.doc AS other_doc",
        "other.line AS other_line",
    )
    candidate_pairs = checkpoint_and_clean_shuffle(
        joined_postings.filter(is_earlier & filters.may_match())
        .selectExpr(*pair_columns, f"{filters.shared_prefix_words()} AS needed")
        .groupBy(*_LINE_KEY, "other_doc", "other_line", "needed")
        .count()
        .filter("count >= needed")
        .drop("count", "needed")
    )
    earlier_words = line_words.toDF("other_doc", "its_line", "other_words").hint(
        "merge"
    )
    return (
        salted_join(
            candidate_pairs, earlier_words, "other_doc", "inner", spread_by="doc, line"
        )
        .filter("other_line = its_line")
        .join(line_words.hint("merge"), _LINE_KEY)
        .filter(
            filters.enough(
                "size(array_intersect(words, other_words))",
                "size(words) + size(other_words)",
            )
        )
        .select(*_LINE_KEY)
        .distinct()
    )
