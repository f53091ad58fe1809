"""A small template language for conversations, compiled to Python closures.

Templates hold text, ``{{ expression }}``, ``{% if %} / {% elif %} / {% else %}
/ {% endif %}``, ``{% for name in list %} / {% endfor %}``, comments ``{# #}``,
and ``{% generation %} / {% endgeneration %}`` around what a model should learn
to write. Expressions have strings, whole numbers, ``true``, ``false``,
``none``, names, fields (``turn.role``, ``turn['role']``), ``+``, comparisons,
``in``, ``not``, ``and``, ``or``, and the filters in :data:`FILTERS`.

The language is a sandbox: it reaches only the values it is given, fields are
looked up in dictionaries and never as Python attributes, and the only loops
are over given lists. A template is parsed to a tree, parts without variables
are computed once, and each remaining node becomes a closure.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any


class TemplateError(ValueError):
    """The template can't be parsed, or asks for something the sandbox doesn't have."""


def escape(text: str) -> str:
    """``text`` with a backslash before every ``<`` and backslash, so it can't hold a control string."""
    return text.replace("\\", "\\\\").replace("<", "\\<")


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}
COMPARE = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    ">": operator.gt,
    "<=": operator.le,
    ">=": operator.ge,
    "in": lambda a, b: a in b,
}
NAMED = {"true": True, "false": False, "none": None}
PIECES = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}|\{#.*?#\}", re.S)
TOKENS = re.compile(r"""\s*(?:(\d+)|('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|([A-Za-z_]\w*)|(==|!=|<=|>=|[<>+.|()\[\]]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t"}


@dataclass(frozen=True)
class Node:
    """A tree node: its kind, fixed details, and child nodes."""

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


@dataclass
class Output:
    """Rendered text in parts, and the character spans of generated text."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, value: Any) -> None:
        text = "" if value is None else str(value)
        self.parts.append(text)
        self.length += len(text)


class _Expression:
    """A parser for one expression."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            found = TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()
        self.tokens.append((0, ""))

    def take(self, *texts: str) -> str:
        """The next token if it is one of ``texts`` and no string, else an empty text."""
        kind, text = self.tokens[0]
        if kind in (3, 4) and text in texts:
            self.tokens.pop(0)
            return text
        return ""

    def need(self, text: str) -> None:
        if not self.take(text):
            raise TemplateError(f"expected {text!r} before {self.tokens[0][1]!r}")

    def whole(self) -> Node:
        node = self.either()
        if self.tokens[0][0]:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        if self.take("not"):
            return Node("not", None, (self.negated(),))
        node = self.joined()
        while sign := self.take(*COMPARE):
            node = Node("compare", sign, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("plus", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.item()
        while self.take("|"):
            _, name = self.tokens.pop(0)
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = Node("filter", name, (node,))
        return node

    def item(self) -> Node:
        kind, text = self.tokens.pop(0)
        if kind == 1:
            node = Node("constant", int(text))
        elif kind == 2:
            node = Node("constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        elif kind == 3:
            node = Node("constant", NAMED[text]) if text in NAMED else Node("name", text)
        elif text == "(":
            node = self.either()
            self.need(")")
        else:
            raise TemplateError(f"unexpected {text!r}")
        while sign := self.take(".", "["):
            if sign == ".":
                node = Node("field", None, (node, Node("constant", self.tokens.pop(0)[1])))
            else:
                node = Node("field", None, (node, self.either()))
                self.need("]")
        return node


def parse(source: str) -> Node:
    """The tree of a template."""
    stack: list[tuple[str, Any, list[Node]]] = [("block", None, [])]
    branches: list[list[tuple[Node, Node]]] = []
    at = 0

    def close(*kinds: str) -> tuple[str, Any, Node]:
        kind, value, body = stack.pop()
        if kind not in kinds:
            raise TemplateError(f"{kinds[0]} ends where {kind} is open")
        return kind, value, Node("block", None, tuple(body))

    for piece in PIECES.finditer(source):
        if piece.start() > at:
            stack[-1][2].append(Node("text", source[at : piece.start()]))
        at = piece.end()
        if piece[1] is not None:
            stack[-1][2].append(Node("print", None, (_Expression(piece[1]).whole(),)))
        if piece[2] is None:
            continue
        word, _, rest = piece[2].strip().partition(" ")
        if word == "if":
            branches.append([])
            stack.append(("if", _Expression(rest).whole(), []))
        elif word in ("elif", "else"):
            _, condition, body = close("if")
            branches[-1].append((condition, body))
            stack.append(("if", _Expression(rest).whole() if word == "elif" else Node("constant", True), []))
        elif word == "endif":
            _, condition, body = close("if")
            chosen = [*branches.pop(), (condition, body)]
            stack[-1][2].append(Node("if", None, tuple(node for pair in chosen for node in pair)))
        elif word == "for":
            name, _, items = rest.strip().partition(" in ")
            if not name.strip().isidentifier():
                raise TemplateError(f"can't loop with {rest!r}")
            stack.append(("for", (name.strip(), _Expression(items).whole()), []))
        elif word == "endfor":
            _, (name, items), body = close("for")
            stack[-1][2].append(Node("for", name, (items, body)))
        elif word == "generation":
            stack.append(("generation", None, []))
        elif word == "endgeneration":
            _, _, body = close("generation")
            stack[-1][2].append(Node("generation", None, (body,)))
        else:
            raise TemplateError(f"unknown statement {word!r}")
    if at < len(source):
        stack[-1][2].append(Node("text", source[at:]))
    return close("block")[2]


def fold(node: Node) -> Node:
    """The same tree with everything that needs no variable computed."""
    children = tuple(fold(child) for child in node.children)
    node = Node(node.kind, node.value, children)
    if node.kind in EVALUATE and all(child.kind == "constant" for child in children):
        return Node("constant", _value(node)({}))
    if node.kind == "print" and children[0].kind == "constant":
        return Node("text", "" if children[0].value is None else str(children[0].value))
    if node.kind == "if":
        pairs = []
        for condition, body in zip(children[::2], children[1::2], strict=True):
            if condition.kind == "constant" and not condition.value:
                continue
            pairs += [condition, body]
            if condition.kind == "constant":
                break
        if not pairs:
            return Node("text", "")
        return pairs[1] if pairs[0].kind == "constant" else Node("if", None, tuple(pairs))
    if node.kind == "block":
        merged: list[Node] = []
        for child in children:
            for part in child.children if child.kind == "block" else (child,):
                if part.kind == "text" and merged and merged[-1].kind == "text":
                    merged[-1] = Node("text", merged[-1].value + part.value)
                elif part != Node("text", ""):
                    merged.append(part)
        return Node("block", None, tuple(merged))
    return node


EVALUATE = {"or", "and", "not", "compare", "plus", "filter", "field"}


def _field(value: Any, key: Any) -> Any:
    if isinstance(value, dict):
        return value.get(key)
    if isinstance(value, (list, str)) and isinstance(key, int) and -len(value) <= key < len(value):
        return value[key]
    return None


def _value(node: Node) -> Callable[[dict], Any]:
    """A closure that computes an expression."""
    kind, own = node.kind, node.value
    if kind == "constant":
        return lambda names: own
    if kind == "name":
        return lambda names: names.get(own)
    parts = [_value(child) for child in node.children]
    first, second = parts[0], parts[-1]
    if kind == "or":
        return lambda names: first(names) or second(names)
    if kind == "and":
        return lambda names: first(names) and second(names)
    if kind == "not":
        return lambda names: not first(names)
    if kind == "compare":
        compare = COMPARE[own]
        return lambda names: compare(first(names), second(names))
    if kind == "plus":
        return lambda names: first(names) + second(names)
    if kind == "filter":
        apply = FILTERS[own]
        return lambda names: apply("" if (value := first(names)) is None else str(value))
    return lambda names: _field(first(names), second(names))


def _writer(node: Node) -> Callable[[dict, Output], None]:
    """A closure that renders a node."""
    if node.kind == "text":
        text = node.value
        return lambda names, out: out.add(text)
    if node.kind == "print":
        value = _value(node.children[0])
        return lambda names, out: out.add(value(names))
    if node.kind == "block":
        writers = [_writer(child) for child in node.children]

        def block(names: dict, out: Output) -> None:
            for write in writers:
                write(names, out)

        return block
    if node.kind == "if":
        pairs = [(_value(c), _writer(b)) for c, b in zip(node.children[::2], node.children[1::2], strict=True)]

        def choose(names: dict, out: Output) -> None:
            for condition, write in pairs:
                if condition(names):
                    write(names, out)
                    return

        return choose
    if node.kind == "for":
        items, write, name = _value(node.children[0]), _writer(node.children[1]), node.value

        def loop(names: dict, out: Output) -> None:
            given = items(names)
            given = given if isinstance(given, list) else []
            for i, item in enumerate(given):
                place = {"index": i + 1, "first": i == 0, "last": i == len(given) - 1}
                write({**names, name: item, "loop": place}, out)

        return loop
    write = _writer(node.children[0])

    def generation(names: dict, out: Output) -> None:
        start = out.length
        write(names, out)
        out.spans.append((start, out.length))

    return generation


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from given values to the rendered text and the spans of generated text."""
    write = _writer(fold(parse(source)))

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.parts), out.spans

    return render
