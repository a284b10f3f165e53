"""Small synthetic corpora and pure-Python helpers for computing expected results."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deedflow.session import create_local_dataframe

DOCS_SCHEMA = "doc_id LONG, text STRING"

# Deliberate edge cases: whitespace variants, combining marks, non-Latin scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\twords ",
    "It's 1984, ISN'T it?! we'll see... 'RE'S",
    "e\u0301 \u0301x é \u212b İstanbul ΣΟΦΟΣ straße",
    "no\u00a0break\u2003em\u2028line\u0085next\x1cfile\u200bzero",
    "日本語 русский ٣٤ ½ \U0001f600\U0001f600 \u1112\u1161\u11ab",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "nul\x00byte \x01 sep\x01arator \x01\x01",
    "a" * 700 + " " + "!" * 301,
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return create_local_dataframe(spark, list(rows), schema).repartition(partitions)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one that needs quoting."""
    conflicting_names = [
        "doc",
        "variant",
        "rest",
        "count",
        "node",
        "root",
        "shard",
        "a.b",
        *names,
    ]
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in conflicting_names])


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted([find(left), find(right)])
        parent[high] = low
    return {node: find(node) for node in parent}
