"""Format chat turns as training text with a loss mask.

The template is compiled once into closures, which tasks apply after Spark has grouped and sorted
the turns. Very long conversations are never collected into a single row: their turns are numbered
across tasks and rendered in parts that concatenate to the same text.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.llm.arrays import chunk_text_batches
from deedflow.llm.frames import quoted_col, checkpoint_and_clean_shuffle, sanitize_text
from deedflow.llm.templates import TurnContext, compile_template
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.ordering import with_row_number
from deedflow.sources.tasks import flat_map, map_batches

TURNS_PER_PART = 1_000

_ESCAPE_PATTERN = re.compile(r"\\(?:\\|x([0-9a-f]+);)")
_RENDERED_SCHEMA = "text STRING, loss_spans ARRAY<STRUCT<start: LONG, stop: LONG>>"
_AUDIT_SCHEMA = "conv_id LONG, n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING, formatted_chars LONG"


class Escaper:
    r"""Reversibly escapes control strings in input text.

    Backslashes are doubled. The first character of a control string is replaced with ``\x<hex>;``.
    A partial control string at the end of the text is also escaped, since later text could complete it.
    """

    def __init__(self, controls: Sequence[str]):
        if any(
            not control or "\\" in control or control[0] in "x0123456789abcdef;"
            for control in controls
        ):
            raise ValueError(
                "A control string may not be empty, hold a backslash, or begin like part of an escape."
            )
        alternatives = [r"\\"]
        for control in controls:
            partial_patterns = [
                rf"{re.escape(control[1:length])}\Z"
                for length in range(1, len(control))
            ]
            alternatives.append(
                f"{re.escape(control[0])}(?={'|'.join([re.escape(control[1:]), *partial_patterns])})"
            )
        self._pattern = re.compile("|".join(alternatives))

    def __call__(self, text: str) -> str:
        return self._pattern.sub(
            lambda match: "\\\\" if match[0] == "\\" else f"\\x{ord(match[0]):x};", text
        )


def unescape(text: str) -> str:
    """Reverse the escaping applied by any ``Escaper``."""
    return _ESCAPE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)) if match[1] else "\\", text
    )


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, the control strings that delimit its turns, and a regex to parse each turn's role and text."""

    template: str
    controls: Sequence[str]
    turn_pattern: str
    variables: Mapping[str, str | int] = field(default_factory=dict)


TAGGED_TURNS = ChatFormat(
    template="""
        {%- for message in messages -%}
            {{ '<turn>' + message.role + '<says>' }}
            {%- if message.role == 'assistant' -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            {{ '</turn>\\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt %}<turn>assistant<says>{% endif -%}
    """,
    controls=("<turn>", "<says>", "</turn>"),
    turn_pattern="<turn>(.*?)<says>(.*?)</turn>\n",
    variables={"add_generation_prompt": False},
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = TAGGED_TURNS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations as ``conv_id, part, text, loss_spans``, in zero-indexed parts of ``turns_per_part`` turns.

    ``loss_spans`` holds the part's half-open code point ranges inside generation markers.
    Null roles and texts are treated as empty. Every row is a turn, including duplicates. Null turn numbers
    sort last, and ties are broken by role and text. Rows with a null id form one conversation.
    """
    render = compile_template(
        chat_format.template, chat_format.variables, Escaper(chat_format.controls)
    )

    def render_part(offset: int, n_turns: int, messages: list[dict]) -> Iterator[tuple]:
        rendered = render(
            [
                TurnContext(turn["role"], turn["text"], offset + i, n_turns)
                for i, turn in enumerate(messages)
            ]
        )
        yield "".join(rendered.parts), rendered.spans

    normalized_df = turns.select(
        quoted_col(id_col).cast("long").alias("conv_id"),
        quoted_col(turn_col).isNull().alias("unnumbered"),
        quoted_col(turn_col).alias("turn"),
        sanitize_text(role_col).alias("role"),
        sanitize_text(text_col).alias("text"),
    )
    return flat_map(
        _group_turns_into_parts(normalized_df, turns_per_part),
        ["first", "length", "messages"],
        render_part,
        _RENDERED_SCHEMA,
    )


def _group_turns_into_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Return one row per part with its sorted ``messages``, ``first`` turn index and conversation ``length``."""
    sort_cols = turns.columns[1:]
    messages = F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("messages")

    def group_as_single_part(df: DataFrame) -> DataFrame:
        grouped_df = (
            df.repartition("conv_id")
            .groupBy("conv_id")
            .agg(F.count("*").alias("length"), messages)
        )
        return grouped_df.selectExpr(
            "conv_id", "0L AS part", "0L AS first", "length", "messages"
        )

    long_convs_df = checkpoint_and_clean_shuffle(
        turns.groupBy("conv_id").count().where(f"count > {part_size}")
    )
    if long_convs_df.isEmpty():
        return group_as_single_part(turns)
    # Cast the id to a non-null string to make the join null-safe.
    join_key = "coalesce(string(conv_id), '') AS key"
    joined_df = skew_aware_join(
        turns.selectExpr("*", join_key),
        long_convs_df.selectExpr(join_key, "count"),
        "key",
        spread_by="turn, text",
    )
    # Aggregate duplicate rows into counts first, since no sort key could distribute them across tasks.
    distinct_df = (
        joined_df.where("count IS NOT NULL")
        .groupBy(*turns.columns)
        .agg(F.count("*").alias("copies"))
    )
    numbered_df = with_row_number(
        distinct_df, ["conv_id"], sort_cols, "place", "copies"
    ).selectExpr(
        "*",
        f"explode(sequence((place - copies) DIV {part_size}, (place - 1) DIV {part_size})) AS part",
    )
    copies_in_part = f"int(least(place, (part + 1) * {part_size}) - greatest(place - copies, part * {part_size}))"
    parts_df = (
        numbered_df.repartition("conv_id", "part")
        .selectExpr("*", f"explode(array_repeat(0, {copies_in_part})) AS copy")
        .groupBy(
            "conv_id",
            "part",
            F.expr(f"part * {part_size} AS first"),
            F.expr("place_total AS length"),
        )
        .agg(messages)
    )
    return group_as_single_part(joined_df.where("count IS NULL")).unionByName(parts_df)


def parse_turns(
    text: str, chat_format: ChatFormat = TAGGED_TURNS
) -> list[tuple[str, str]]:
    """Parse a formatted conversation, or one of its parts, into ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in re.findall(chat_format.turn_pattern, text, re.DOTALL)
    ]


def audit_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = TAGGED_TURNS
) -> DataFrame:
    """Compute counts and checksums of formatted conversations to detect data loss, injection or masking errors.

    Returns, per conversation: ``n_turns``, ``turns_sha256`` over the newline-terminated roles and
    texts, ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, and
    ``formatted_chars``. Hashing is sequential, so parts are streamed one at a time, in order.
    """
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns = parse_turns(part["text"], chat_format)
            loss_text = "".join(
                unescape(part["text"][span["start"] : span["stop"]])
                for span in part["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(schema.names, values))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(
            chunk.to_pylist() for chunk in chunk_text_batches(batches)
        )
        for rows in batched(
            (
                audit_conversation(*group)
                for group in groupby(parts, itemgetter("conv_id"))
            ),
            4096,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    return map_batches(
        formatted_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        audit_partition,
        _AUDIT_SCHEMA,
    )
