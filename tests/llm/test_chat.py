"""Tests for the template compiler and chat formatting. All chat turns are synthetic test data."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedflow.llm.chat import (
    TAGGED_TURNS,
    Escaper,
    audit_conversations,
    format_conversations,
    parse_turns,
    unescape,
)
from deedflow.llm.templates import (
    Node,
    TemplateError,
    TurnContext,
    compile_template,
    fold,
    parse,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<says>",
    "</tu",
    "rn>",
    "<",
    "\\",
    "\\x3c;",
    "\n",
    "é\U0001f600",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def render_template(source, messages, **variables):
    render = compile_template(source, variables, Escaper(TAGGED_TURNS.controls))
    output = render(
        [
            TurnContext(role, text, index, len(messages))
            for index, (role, text) in enumerate(messages)
        ]
    )
    return "".join(output.parts), output.spans


def compute_expected_audit(conv_id, messages):
    assistant_text = "".join(text for role, text in messages if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return conv_id, len(messages), digests[0], len(assistant_text), digests[1]


def test_renders_supported_template_syntax():
    source = """{{ bos }}{# nothing #}
        {%- for m in messages -%}
          {% set who = m['role'] | upper %}
          {%- if loop.first and not m.role in 'user assistant' %}[{{ who }}]
          {%- elif loop.index0 % 2 == 1 %}{{ loop.index ~ '/' ~ loop.length + ' ' }}
          {%- else %}{% generation %}{{ m.content | trim + eos }}{% endgeneration %}{% endif -%}
          {{ '' if loop.last else '}}' }}
        {%- endfor %}{{ 1 + 2 }}"""
    messages = [("system", "s"), ("user", "u"), ("assistant", " <turn> ")]
    text, spans = render_template(source, messages, bos="<turn>", eos="</turn>")
    assert text == r"<turn>[SYSTEM]}}2/3 }}\x3c;turn></turn>3"
    assert [text[start:stop] for start, stop in spans] == [r"\x3c;turn></turn>"]


def test_folds_constants_and_eliminates_dead_branches():
    tree = parse(
        "a{% set n = 2 + 3 %}{% if n > 4 and loud %}{{ 'b' | upper ~ n }}{% else %}never{% endif %}c"
    )
    assert fold(tree, {"loud": Node("constant", True)}).children == (
        Node("text", "aB5c"),
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.content.format }}",
        "{{ open('x') }}",
        "{{ m.content | eval }}",
        "{{ '%s' % 1 }}",
        "{{ m.content",
        "{% if true %}",
        "{% include 'x' %}",
        "{% for n in messages %}{% endfor %}",
        "{% set a = m.role %}" + "{% set a = a ~ a %}" * 40,
        "{% set a = 'x' %}" + "{% set a = a ~ a %}" * 40,
    ],
)
def test_rejects_invalid_or_unsafe_templates(body):
    with pytest.raises(TemplateError):
        render_template(
            "{% for m in messages %}" + body + "{% endfor %}", [("user", "hello")]
        )


@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT_STRATEGY | st.just("assistant"), ADVERSARIAL_TEXT_STRATEGY
        ),
        min_size=1,
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection(messages):
    text, spans = render_template(
        TAGGED_TURNS.template, messages, **TAGGED_TURNS.variables
    )
    assert all(
        text.count(control) == len(messages) for control in TAGGED_TURNS.controls
    )
    assert parse_turns(text) == messages
    assistant_texts = [unescape(text[start:stop]) for start, stop in spans]
    assert assistant_texts == [
        content for role, content in messages if role == "assistant"
    ]


@given(ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY)
def test_concatenated_escaped_texts_cannot_form_control_token(left, right):
    escape = Escaper(TAGGED_TURNS.controls)
    assert not any(
        control in escape(left) + escape(right) for control in TAGGED_TURNS.controls
    )


@pytest.mark.parametrize("turns_per_part", [1000, 7])
def test_formats_edge_case_rows_and_long_conversation(spark, turns_per_part):
    rows = [
        (1, n, ["user", "assistant"][n % 2], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000] * 3)
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, None, None),
    ]
    rows += [(None, 0, "user", "no id"), *[(None, 1, "assistant", "again")] * 20]
    turns = with_clashing_columns(
        documents(spark, rows, TURNS_SCHEMA), "part", "messages", "key"
    )
    formatted = format_conversations(turns, turns_per_part=turns_per_part)
    assert max(len(parse_turns(row.text)) for row in formatted.collect()) == min(
        turns_per_part, 39
    )
    assert_rows_equal(
        audit_conversations(formatted).drop("formatted_chars"),
        [
            compute_expected_audit(
                1, [(role, text or "") for _, _, role, text in rows[:39]]
            ),
            compute_expected_audit(
                2, [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
            ),
            compute_expected_audit(
                None, [("user", "no id"), *[("assistant", "again")] * 20]
            ),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(documents(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )
