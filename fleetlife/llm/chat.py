"""Formatting conversations with compiled templates.

A template has plain text, ``{{ value }}``, ``{% for x in xs %}``, ``{% if %}``
with ``{% else %}``, and ``{% generation %}`` around what a model is trained to
say.  It is parsed into a tree, constant parts are folded, and each node becomes
a Python closure.  Templates reach the values that they are given and the named
filters, nothing else.
"""

from __future__ import annotations

import ast
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings with a meaning to common chat formats. None of them appears in an escaped text.
CONTROLS = ["<|turn|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
TEMPLATE = ("{% for turn in turns %}<|turn|>{{ turn.role | name }}\n"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}<|end|>\n{% endfor %}")

_TAILS = "|".join(sorted((re.escape(c[1:]) for c in CONTROLS), key=len, reverse=True))
_PLAIN = re.compile(rf"([<\[])(\\*)(?=(?:{_TAILS}))")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?=(?:{_TAILS}))")


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string, and one more where there are some already."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def escape_name(text: str) -> str:
    """A role on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "name": escape_name, "trim": str.strip}


class TemplateError(ValueError):
    """The template uses something that the language doesn't have."""


@dataclass
class Node:
    """``kind`` is text, value, for, if or generation."""

    kind: str
    value: object = None
    name: str = ""
    body: list["Node"] = field(default_factory=list)
    other: list["Node"] = field(default_factory=list)


@dataclass
class Constant:
    value: object


def _value(tree: ast.AST) -> Constant | Callable[[dict], object]:
    """A closure for an expression, or its value if nothing in it varies."""
    match tree:
        case ast.Constant(value=value) if isinstance(value, (str, int, float, bool, type(None))):
            return Constant(value)
        case ast.Name(id=name):
            return lambda scope: scope[name]
        case ast.Attribute(value=of, attr=name):
            return _apply(lambda x: x[name], of)
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _apply(FILTERS[name], left)
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _apply(lambda a, b: a + b, left, right)
        case ast.Compare(left=left, ops=[ast.Eq()], comparators=[right]):
            return _apply(lambda a, b: a == b, left, right)
        case ast.Compare(left=left, ops=[ast.NotEq()], comparators=[right]):
            return _apply(lambda a, b: a != b, left, right)
        case ast.UnaryOp(op=ast.Not(), operand=of):
            return _apply(lambda x: not x, of)
        case ast.BoolOp(op=op, values=[first, *rest]):
            join = (lambda a, b: a and b) if isinstance(op, ast.And) else (lambda a, b: a or b)
            return _apply(join, first, rest[0] if len(rest) == 1 else ast.BoolOp(op, rest))
    raise TemplateError(f"not part of the template language: {ast.dump(tree)[:80]}")


def _apply(f: Callable, *trees: ast.AST) -> Constant | Callable[[dict], object]:
    args = [_value(t) for t in trees]
    if all(isinstance(a, Constant) for a in args):
        return Constant(f(*(a.value for a in args)))
    calls = [(lambda scope, v=a.value: v) if isinstance(a, Constant) else a for a in args]
    return lambda scope: f(*(c(scope) for c in calls))


def _expression(source: str) -> Constant | Callable[[dict], object]:
    try:
        return _value(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read {source!r}") from error


def parse(template: str) -> list[Node]:
    """The template's tree, with constant values as text, decided conditions resolved and neighbouring texts joined."""
    root = Node("root")
    open_, target = [root], [root.body]
    for part in re.split(r"({{.*?}}|{%.*?%})", template, flags=re.S):
        if part.startswith("{{"):
            value = _expression(part[2:-2])
            target[-1].append(Node("text", str(value.value)) if isinstance(value, Constant) else Node("value", value))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word == "else" and open_[-1].kind == "if":
                target[-1] = open_[-1].other
            elif word.startswith("end") and len(open_) > 1 and open_[-1].kind == word[3:]:
                node = open_.pop()
                target.pop()
                if node.kind == "if" and isinstance(node.value, Constant):
                    target[-1] += node.body if node.value.value else node.other
                else:
                    target[-1].append(node)
            elif word == "for" and (m := re.fullmatch(r"(\w+) in (.+)", rest, re.S)):
                open_.append(Node("for", _expression(m[2]), m[1]))
                target.append(open_[-1].body)
            elif word == "if" or word == "generation" and not rest:
                open_.append(Node(word, _expression(rest) if rest else None))
                target.append(open_[-1].body)
            else:
                raise TemplateError(f"unexpected {part}")
        elif part:
            target[-1].append(Node("text", part))
    if len(open_) > 1:
        raise TemplateError(f"{open_[-1].kind} is not closed")
    return _joined(root.body)


def _joined(nodes: list[Node]) -> list[Node]:
    out: list[Node] = []
    for node in nodes:
        node.body, node.other = _joined(node.body), _joined(node.other)
        if node.kind == "text" and out and out[-1].kind == "text":
            out[-1] = Node("text", out[-1].value + node.value)
        else:
            out.append(node)
    return out


Piece = tuple[str, bool]


def compiled(template: str) -> Callable[[dict], Iterator[Piece]]:
    """A function from the template's values to pieces of output, each with whether a model is trained to say it.

    Pieces come as the values are read, so a conversation may be an iterator of any length.
    """
    return _sequence(parse(template), False)


def _sequence(nodes: list[Node], said: bool) -> Callable[[dict], Iterator[Piece]]:
    steps = [_closure(n, said) for n in nodes]

    def run(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return run


def _closure(node: Node, said: bool) -> Callable[[dict], Iterator[Piece]]:
    value = (lambda scope: node.value.value) if isinstance(node.value, Constant) else node.value
    if node.kind == "text":
        return lambda scope, out=((node.value, said),): out
    if node.kind == "value":
        return lambda scope: ((str(value(scope)), said),)
    body = _sequence(node.body, said or node.kind == "generation")
    if node.kind == "generation":
        return body
    if node.kind == "if":
        other = _sequence(node.other, said)
        return lambda scope: body(scope) if value(scope) else other(scope)

    def loop(scope: dict) -> Iterator[Piece]:
        for item in value(scope):
            yield from body(scope | {node.name: item})
    return loop


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= size or chars > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def formatted(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Conversations as pieces of formatted text: ``conv_id``, ``text``, ``said``.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``; null roles and texts are
    empty.  Turns are ordered by number, then role and text.  A conversation's
    pieces follow one another in one partition; put together they are its
    output.  They are made while turns are read, so a very long conversation
    needs no more memory than a short one.
    """
    ordered = (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compiled(template)
        pieces = ((conv, text, said) for conv, rows in groupby(_rows(batches), lambda r: r[0])
                  for text, said in render({"turns": ({"role": r[1], "text": r[2]} for r in rows)}))
        yield from _batches(pieces, pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("said", pa.bool_())]))

    return ordered.mapInArrow(write, "conv_id long, text string, said boolean")


def turns_of(pieces: Iterator[str]) -> Iterator[tuple[str, str]]:
    """Roles and texts, read back from the output of TEMPLATE."""
    held = ""
    for piece in pieces:
        held += piece
        while held.startswith("<|turn|>") and (end := held.find("<|end|>\n")) >= 0:
            role, _, text = held[len("<|turn|>") : end].partition("\n")
            yield unescape_name(role), unescape(text)
            held = held[end + len("<|end|>\n") :]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read the output back, and return counts and digests of what was found."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, pieces in groupby(rows, lambda r: r[0]):
            turn_hash, loss_hash, count = hashlib.sha256(), hashlib.sha256(), {"loss": 0, "all": 0}

            def output() -> Iterator[str]:
                for _, text, said in pieces:
                    count["all"] += len(text)
                    if said:
                        plain = unescape(text)
                        count["loss"] += len(plain)
                        loss_hash.update(plain.encode())
                    yield text

            n = 0
            for role, text in turns_of(output()):
                turn_hash.update(f"{role}\n{text}\n".encode())
                n += 1
            yield conv, n, turn_hash.hexdigest(), count["loss"], loss_hash.hexdigest(), count["all"]

    return formatted(turns).mapInArrow(
        lambda batches: _batches(digest(_rows(batches)), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
