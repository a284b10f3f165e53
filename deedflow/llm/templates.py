"""A sandboxed language for chat templates, compiled to closures.

    {{ value }}                                    output; data is escaped, template literals are not
    {% for message in messages %} {% endfor %}     once, at the top level; binds message.role, message.content
                                                   and loop.index0, loop.index, loop.first, loop.last, loop.length
    {% if %} {% elif %} {% else %} {% endif %}
    {% set name = value %}                         in scope until the end of the enclosing block
    {% generation %} {% endgeneration %}           marks the text a model is trained to generate
    {# comment #}, and a - just inside a tag delimiter to strip the adjacent whitespace

Expressions support strings, integers, true, false, ``a if c else b``, ``or and not``, comparisons,
``in``, ``+ - ~``, ``%`` and the filters ``trim upper lower capitalize length``. Names are resolved
at compile time against this allowlist, so templates cannot access attributes, make calls or import modules.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

_TAG = re.compile(
    r"""(\{#.*?#\}|\{[{%](?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?[%}]\})""",
    re.DOTALL,
)
_TOKEN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[\w.]+|[=!<>]=|\S""", re.DOTALL
)
_STRING_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-", "~"),
    ("%",),
)
_FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
_FUNCTIONS: dict[str, Callable] = {
    **_FILTERS,
    "or": lambda left, right: left or right,
    "and": lambda left, right: left and right,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
    "%": lambda left, right: operator.index(left) % right,
    "choice": lambda condition, if_true, if_false: if_true if condition else if_false,
}
# Cap the expression size, because each ``set`` can double it.
_MAX_EXPRESSION_NODES = 1_000


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Node(NamedTuple):
    """An AST node. ``constant``, ``name`` and ``call`` are expressions; every other kind is a statement."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


class TurnContext(NamedTuple):
    """The values for one turn, which are the only data a template can access at render time."""

    role: str
    content: str
    index0: int
    length: int


def parse(source: str) -> Node:
    """Parse a template into an abstract syntax tree."""
    body, _ = _parse_block(_pieces(source), (None,))
    return body


def _pieces(source: str) -> Iterator[tuple[str | None, Any]]:
    """Tokenize into ``("text", content)``, ``("output", tokens)`` or ``(keyword, tokens)``; end with ``(None, [])``."""
    parts = ["", *_TAG.split(source), ""]
    for previous_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}.")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "text", text.rstrip() if tag[2:3] == "-" else text
        tokens = _TOKEN.findall(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith(("{{", "{%")):
            yield (
                ("output", tokens)
                if tag[1] == "{"
                else (f"%{_consume_token(tokens)}", tokens)
            )
    yield None, []


def _parse_block(
    segments: Iterator, terminators: Sequence[str | None]
) -> tuple[Node, tuple]:
    statements = []
    for keyword, tokens in segments:
        if keyword in terminators:
            break
        if keyword == "text":
            statements.append(Node("text", tokens))
        elif keyword == "output":
            statements.append(Node("output", None, (_parse_full_expression(tokens),)))
        elif keyword == "%if":
            statements.append(_parse_if(segments, tokens))
        elif keyword == "%set" and tokens[1:2] == ["="]:
            statements.append(
                Node("set", tokens[0], (_parse_full_expression(tokens[2:]),))
            )
        elif (
            keyword == "%for"
            and tokens[1:] == ["in", "messages"]
            and None in terminators
        ):
            statements.append(
                Node("for", tokens[0], _parse_block(segments, ["%endfor"])[:1])
            )
        elif keyword == "%generation":
            statements.append(
                Node("generation", None, _parse_block(segments, ["%endgeneration"])[:1])
            )
        else:
            raise TemplateError(
                f"Unexpected {keyword or 'end of template'} {' '.join(tokens)}".strip()
            )
    return Node("block", None, tuple(statements)), (keyword, tokens)


def _parse_if(segments: Iterator, tokens: list[str]) -> Node:
    condition = _parse_full_expression(tokens)
    then_branch, (keyword, tokens) = _parse_block(
        segments, ["%elif", "%else", "%endif"]
    )
    else_branch = Node("block")
    if keyword != "%endif":
        else_branch = (
            _parse_if(segments, tokens)
            if keyword == "%elif"
            else _parse_block(segments, ["%endif"])[0]
        )
    return Node("if", None, (condition, then_branch, else_branch))


def _consume_token(tokens: list[str], *expected: str) -> str:
    if not tokens or (expected and tokens[0] not in expected):
        raise TemplateError(
            f"Expected {' or '.join(expected) or 'more'} before {' '.join(tokens) or 'the tag ends'}."
        )
    return tokens.pop(0)


def _parse_full_expression(tokens: list[str]) -> Node:
    expression = _parse_conditional(tokens)
    if tokens:
        raise TemplateError(f"Unexpected {' '.join(tokens)}.")
    return expression


def _parse_conditional(tokens: list[str]) -> Node:
    then_branch = _parse_binary(tokens, 0)
    if tokens[:1] != ["if"]:
        return then_branch
    _ = _consume_token(tokens)
    condition = _parse_binary(tokens, 0)
    _ = _consume_token(tokens, "else")
    return Node("call", "choice", (condition, then_branch, _parse_conditional(tokens)))


def _parse_binary(tokens: list[str], level: int) -> Node:
    if level == len(_PRECEDENCE):
        return _parse_filtered(tokens)
    if tokens[:1] == ["not"] and "==" in _PRECEDENCE[level]:
        return Node("call", _consume_token(tokens), (_parse_binary(tokens, level),))
    left = _parse_binary(tokens, level + 1)
    while tokens and tokens[0] in _PRECEDENCE[level]:
        left = Node(
            "call", _consume_token(tokens), (left, _parse_binary(tokens, level + 1))
        )
    return left


def _parse_filtered(tokens: list[str]) -> Node:
    token = _consume_token(tokens)
    if token == "(":
        node = _parse_conditional(tokens)
        _ = _consume_token(tokens, ")")
    elif token[0] in "'\"":
        node = Node(
            "constant",
            re.sub(
                r"\\(.)",
                lambda match: _STRING_ESCAPES.get(match[1], match[1]),
                token[1:-1],
            ),
        )
    elif token.isdecimal() or token in ("true", "false"):
        node = Node("constant", int(token) if token.isdecimal() else token == "true")
    elif tokens[:1] == ["["]:
        _ = _consume_token(tokens)
        field = _consume_token(tokens)
        _ = _consume_token(tokens, "]")
        node = Node("name", f"{token}.{field[1:-1]}")
    else:
        node = Node("name", token)
    while tokens[:1] == ["|"]:
        _consume_token(tokens)
        node = Node("call", _consume_token(tokens, *_FILTERS), (node,))
    return node


def fold(node: Node, bindings: Mapping[str, Node]) -> Node:
    """Resolve names, fold constant expressions, eliminate dead branches and merge adjacent text."""
    if node.kind == "name":
        if node.value not in bindings:
            raise TemplateError(f"Unknown name {node.value}.")
        return bindings[node.value]
    if node.kind == "block":
        scope, statements = dict(bindings), []
        for statement in node.children:
            if statement.kind == "set":
                scope[statement.value] = fold(statement.children[0], scope)
            else:
                statements.append(fold(statement, scope))
        return _make_block_node(statements)
    if node.kind == "for":
        bindings = {**bindings, **_loop_bindings(node.value)}
    children = tuple(fold(child, bindings) for child in node.children)
    if (node.kind == "if" or node[:2] == ("call", "choice")) and children[
        0
    ].kind == "constant":
        return children[1] if children[0].value else children[2]
    if node.kind == "call" and sum(map(_tree_size, children)) > _MAX_EXPRESSION_NODES:
        raise TemplateError("An expression is too large.")
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        try:
            return Node(
                "constant", _FUNCTIONS[node.value](*[child.value for child in children])
            )
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"Cannot apply {node.value}: {error}") from error
    return (
        _make_output_node(children[0])
        if node.kind == "output"
        else node._replace(children=children)
    )


def _tree_size(node: Node) -> int:
    return 1 + len(str(node.value)) // 100 + sum(map(_tree_size, node.children))


def _loop_bindings(loop_var: str) -> dict[str, Node]:
    role, content, index0, length = [
        Node("name", field) for field in TurnContext._fields
    ]
    index = Node("call", "+", (index0, Node("constant", 1)))
    return {
        f"{loop_var}.role": role,
        f"{loop_var}.content": content,
        "loop.index0": index0,
        "loop.index": index,
        "loop.length": length,
        "loop.first": Node("call", "not", (index0,)),
        "loop.last": Node("call", "==", (index, length)),
    }


def _is_text(node: Node) -> bool:
    if node.kind == "call" and node.value in ("+", "choice"):
        return _is_text(node.children[-1])
    if node.kind == "call":
        return node.value in {"~", *_FILTERS} - {"length"}
    return (
        isinstance(node.value, str)
        if node.kind == "constant"
        else node.value in ("role", "content")
    )


def _make_output_node(value: Node) -> Node:
    """Build the output node for an expression, splitting out template literals so that they are not escaped."""
    if value.kind == "constant":
        return Node("text", str(value.value))
    if value.kind == "call" and value.value in ("+", "~") and _is_text(value):
        return _make_block_node(list(map(_make_output_node, value.children)))
    if value[:2] == ("call", "choice"):
        return Node(
            "if", None, (value.children[0], *map(_make_output_node, value.children[1:]))
        )
    return Node("output", None, (value,))


def _make_block_node(statements: Sequence[Node]) -> Node:
    merged: list[Node] = []
    for statement in statements:
        for child in statement.children if statement.kind == "block" else [statement]:
            if child.kind == "text" and merged and merged[-1].kind == "text":
                merged[-1] = Node("text", merged[-1].value + child.value)
            elif child != Node("text", ""):
                merged.append(child)
    return Node("block", None, tuple(merged))


class RenderBuffer:
    """Accumulates rendered text and the code point ranges covered by generation blocks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def compile_node(node: Node, escape: Callable[[str], str]) -> Callable:
    """Compile a folded node to a closure that takes a ``TurnContext`` and, for statements, a ``RenderBuffer``."""
    value = node.value
    child_fns = [compile_node(child, escape) for child in node.children]

    def render_block(turn: TurnContext, out: RenderBuffer) -> None:
        for child_fn in child_fns:
            child_fn(turn, out)

    def render_generation(turn: TurnContext, out: RenderBuffer) -> None:
        start = out.length
        n_previous_spans = len(out.spans)
        render_block(turn, out)
        out.spans[n_previous_spans:] = [(start, out.length)]

    match node.kind:
        case "constant":
            return lambda turn: value
        case "name":
            return operator.itemgetter(TurnContext._fields.index(value))
        case "call":
            function = _FUNCTIONS[value]
            return lambda turn: function(*[child_fn(turn) for child_fn in child_fns])
        case "text":
            return lambda turn, out: out.write(value)
        case "output":
            return lambda turn, out: out.write(escape(str(child_fns[0](turn))))
        case "if":
            return lambda turn, out: child_fns[1 if child_fns[0](turn) else 2](
                turn, out
            )
    return render_generation if node.kind == "generation" else render_block


def compile_template(
    source: str, variables: Mapping[str, str | int], escape: Callable[[str], str]
) -> Callable:
    """Compile a template to a function that renders one or more consecutive turns into a ``RenderBuffer``.

    Content before the loop is rendered with the conversation's first turn and content after it with the last,
    so rendering a conversation in chunks and concatenating them gives the same result as rendering it whole.
    """
    if not all(isinstance(value, str | int) for value in variables.values()):
        raise TemplateError("Variables must be strings, integers or booleans.")
    statements = fold(
        parse(source),
        {name: Node("constant", value) for name, value in variables.items()},
    ).children
    loop_indices = [
        i for i, statement in enumerate(statements) if statement.kind == "for"
    ]
    if len(loop_indices) != 1:
        raise TemplateError("A template loops over the messages exactly once.")
    sections = (
        statements[: loop_indices[0]],
        statements[loop_indices[0]].children,
        statements[loop_indices[0] + 1 :],
    )
    render_prefix, render_turn, render_suffix = [
        compile_node(_make_block_node(section), escape) for section in sections
    ]

    def render(turns: Sequence[TurnContext]) -> RenderBuffer:
        out = RenderBuffer()
        if turns[0].index0 == 0:
            render_prefix(None, out)
        for turn in turns:
            render_turn(turn, out)
        if turns[-1].index0 + 1 == turns[-1].length:
            render_suffix(None, out)
        return out

    return render
