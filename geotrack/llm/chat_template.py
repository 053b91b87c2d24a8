"""Chat formatting: templates compiled to Python closures.

A template is text with ``{{ expression }}`` and the tags ``{% for x in xs %}``, ``{% if a == b %}``, ``{% else %}``,
``{% endfor %}``, ``{% endif %}``, ``{% generation %}`` and ``{% endgeneration %}``; the last two mark what a model is
trained to write. An expression is a quoted string, a name or a key of one (``turn.role``), comparisons with
``==`` and ``!=``, and filters after ``|``. Templates reach only the values handed to them and the named filters:
there are no calls, no attributes of Python objects and no loops but those over the given lists.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
    "{% if prompt %}<|im_start|>assistant<|im_sep|>{% endif %}")
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)
TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
WORD = re.compile(r"""\s*("[^"]*"|'[^']*'|==|!=|\||[A-Za-z_][\w.]*|\S)""")


def escape(text: str) -> str:
    """Break up control strings: ``<|`` gets a backslash inside, and ``<\\|`` one more than it has."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip}


class TemplateError(ValueError):
    """The template is not in the language."""


@dataclass
class Output:
    """Rendered text in parts, its length and the spans between generation markers."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Node:
    """``kind`` is text, show, for, if or generation; ``value`` its text or expression."""

    kind: str
    value: object = None
    body: tuple[Node, ...] = ()
    other: tuple[Node, ...] = ()


# Expressions are ("text", value), ("name", path), ("filter", name, e) or ("==" or "!=", e, e).

def parse_expression(source: str) -> tuple:
    words = WORD.findall(source)

    def value() -> tuple:
        word = words.pop(0) if words else ""
        if word[:1] in ("'", '"') and len(word) > 1:
            found = ("text", word[1:-1])
        elif re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", word):
            found = ("name", tuple(word.split(".")))
        else:
            raise TemplateError(f"no value in {source!r}")
        while words[:1] == ["|"]:
            name = words[1] if len(words) > 1 else ""
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            del words[:2]
            found = ("filter", name, found)
        return found

    found = value()
    if words and words[0] in ("==", "!="):
        found = (words.pop(0), found, value())
    if words:
        raise TemplateError(f"cannot read {source!r}")
    return fold_expression(found)


def fold_expression(e: tuple) -> tuple:
    """Work out filters and comparisons of constants."""
    if e[0] == "filter" and e[2][0] == "text":
        return "text", FILTERS[e[1]](e[2][1])
    if e[0] in ("==", "!=") and e[1][0] == e[2][0] == "text":
        return "text", "yes" if (e[1][1] == e[2][1]) == (e[0] == "==") else ""
    return e


def parse(source: str) -> tuple[Node, ...]:
    """The template's syntax tree, constants folded."""
    pieces = [x for x in TAG.split(source) if x]

    def block(ends: tuple[str, ...]) -> tuple[tuple[Node, ...], str]:
        nodes: list[Node] = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{") and piece.endswith("}}"):
                nodes.append(Node("show", parse_expression(piece[2:-2])))
            elif piece.startswith("{%") and piece.endswith("%}"):
                tag, _, rest = piece[2:-2].strip().partition(" ")
                if tag in ends and not rest:
                    return fold(nodes), tag
                nodes.append(opened(tag, rest))
            else:
                nodes.append(Node("text", piece))
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return fold(nodes), ""

    def opened(tag: str, rest: str) -> Node:
        if tag == "generation" and not rest:
            return Node(tag, body=block(("endgeneration",))[0])
        if tag == "if":
            body, end = block(("else", "endif"))
            return Node(tag, parse_expression(rest), body, block(("endif",))[0] if end == "else" else ())
        if tag == "for" and (m := re.fullmatch(r"\s*([A-Za-z_]\w*) in (.+)", rest)):
            return Node(tag, (m[1], parse_expression(m[2])), block(("endfor",))[0])
        raise TemplateError(f"cannot read the tag {tag} {rest}")

    return block(())[0]


def fold(nodes: list[Node]) -> tuple[Node, ...]:
    """Turn constant expressions into text, choose constant branches and join neighbouring texts."""
    out: list[Node] = []
    for node in nodes:
        constant = node.kind in ("show", "if") and node.value[0] == "text"
        if constant and node.kind == "if":
            parts = node.body if node.value[1] else node.other
        else:
            parts = (Node("text", node.value[1]),) if constant else (node,)
        for part in parts:
            if part.kind == "text" and out and out[-1].kind == "text":
                out[-1] = Node("text", out[-1].value + part.value)
            else:
                out.append(part)
    return tuple(out)


def compile_expression(e: tuple) -> Callable[[dict], object]:
    if e[0] == "text":
        return lambda values: e[1]
    if e[0] == "name":
        def look_up(values: dict) -> object:
            for key in e[1]:
                values = values.get(key, "") if isinstance(values, dict) else ""
            return values
        return look_up
    if e[0] == "filter":
        change, inner = FILTERS[e[1]], compile_expression(e[2])
        return lambda values: change(str(inner(values)))
    left, right, same = compile_expression(e[1]), compile_expression(e[2]), e[0] == "=="
    return lambda values: (left(values) == right(values)) == same


def compile_nodes(nodes: tuple[Node, ...]) -> Callable[[dict, Output], None]:
    steps = [compile_node(n) for n in nodes]

    def run(values: dict, out: Output) -> None:
        for step in steps:
            step(values, out)
    return run


def compile_node(node: Node) -> Callable[[dict, Output], None]:
    if node.kind == "text":
        return lambda values, out: out.write(node.value)
    body = compile_nodes(node.body)
    if node.kind == "generation":
        def mark(values: dict, out: Output) -> None:
            start = out.length
            body(values, out)
            out.spans.append((start, out.length))
        return mark
    if node.kind == "for":
        name, items = node.value[0], compile_expression(node.value[1])

        def loop(values: dict, out: Output) -> None:
            for item in items(values) or ():
                body({**values, name: item}, out)
        return loop
    value = compile_expression(node.value)
    if node.kind == "show":
        return lambda values, out: out.write(str(value(values)))
    other = compile_nodes(node.other)
    return lambda values, out: (body if value(values) else other)(values, out)


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function from the template's values, given by name, to the text and its generation spans."""
    run = compile_nodes(parse(source))

    def render(**values: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(values, out)
        return "".join(out.parts), out.spans
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn that ``CHAT_TEMPLATE`` formatted."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(rows: DataFrame, template: str = CHAT_TEMPLATE, prompt: bool = False) -> DataFrame:
    """One row per ``conv_id`` with ``formatted`` text and ``loss``, the spans (start, end) a model learns to write.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns come in ascending order, null first, ties by
    role and text; repeated rows are repeated turns. Null roles and texts are empty. Rows with a null
    ``conv_id`` make up one conversation. Spans count code points. With ``prompt``, the text ends where an
    assistant's answer would begin.
    """
    render = compile_template(template)

    @F.pandas_udf(T.StructType().add("formatted", "string").add(
        "loss", T.ArrayType(T.StructType().add("start", "long").add("end", "long"))))
    def formatted(conversations: pd.Series) -> pd.DataFrame:
        done = [render(turns=[{"role": t["role"], "text": t["text"]} for t in turns], prompt=prompt) for turns in conversations]
        return pd.DataFrame({"formatted": [text for text, _ in done],
                             "loss": [[{"start": a, "end": b} for a, b in spans] for _, spans in done]})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", formatted("turns").alias("out")).select("conv_id", "out.*")
