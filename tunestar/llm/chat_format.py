"""Chat transcripts rendered through templates, with marks on what a model should learn to generate.

A template is compiled once: it is parsed into a syntax tree, constant parts are folded into
literal text, and what remains becomes a chain of Python closures that render conversations. The
language is sandboxed by construction, as it has no calls and looks names up in the given data only:

    {{ value }}                                 writes a value; null writes nothing
    {% for x in values %} ... {% endfor %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}    marks text to be learnt

Expressions have strings, numbers, names, x.key or x['key'], comparisons, and, or, not, + and the
filters ``| escape``, ``| trim``, ``| upper`` and ``| lower``.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TemplateError(ValueError):
    """The template is malformed or uses something outside the language."""


class Controls:
    """Control strings of a format, and a reversible way to write them inside texts.

    A backslash after the first character takes a control string's meaning away. Where a text
    already has backslashes there, it gets one more, so taking one away restores any text.
    """

    def __init__(self, strings: list[str]) -> None:
        heads, tails = zip(*((re.escape(s[0]), re.escape(s[1:])) for s in strings), strict=True)
        self._plain = re.compile("|".join(rf"(?<={h})(?=\\*{t})" for h, t in zip(heads, tails, strict=True)))
        self._escaped = re.compile("|".join(rf"(?<={h})\\(?=\\*{t})" for h, t in zip(heads, tails, strict=True)))

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda _: "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)


@dataclass
class Output:
    """Text written so far, and the spans of it inside generation marks."""

    parts: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


Names = dict[str, object]
Value = Callable[[Names], object]
Step = Callable[[Names, Output], None]


@dataclass
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: object

    def __call__(self, names: Names) -> object:
        return self.value


COMPARISONS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le,
    ast.Gt: operator.gt, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b,
}
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)


def look_up(value: object, key: object) -> object:
    """A key of a mapping; null where it has none, and nothing of any other kind of value."""
    return value.get(key) if isinstance(value, dict) else None


class Template:
    """A compiled template; ``render`` takes the data by name."""

    def __init__(self, source: str, controls: Controls) -> None:
        text = lambda value: "" if value is None else str(value)
        self.filters = {
            "escape": lambda v: controls.escape(text(v)), "trim": lambda v: text(v).strip(),
            "upper": lambda v: text(v).upper(), "lower": lambda v: text(v).lower(),
        }
        self.tags = self._tags(source)
        self.steps, ended_by = self._block(())
        del self.tags

    def render(self, **names: object) -> tuple[str, list[tuple[int, int]]]:
        """The text, and the (start, end) spans of it that are to be learnt."""
        output = Output()
        for step in self.steps:
            step(names, output)
        return "".join(output.parts), output.spans

    def _tags(self, source: str) -> Iterator[tuple[str, str]]:
        at = 0
        for tag in TAG.finditer(source):
            yield "text", source[at : tag.start()]
            yield ("value", tag[1]) if tag[1] is not None else ("order", tag[2].strip())
            at = tag.end()
        yield "text", source[at:]

    def _block(self, ends: tuple[str, ...]) -> tuple[list[Step], str]:
        """Steps up to an order that begins with one of ``ends``, and that order."""
        steps: list[Step] = []
        literal: list[str] = []  # folded constant text not yet turned into a step

        def settle() -> None:
            if joined := "".join(literal):
                steps.append(lambda names, output: output.write(joined))
            literal.clear()

        for kind, content in self.tags:
            word = content.split(" ")[0] if kind == "order" else ""
            if kind == "text":
                literal.append(content)
            elif kind == "value":
                value = self._expression(content)
                if isinstance(value, Constant):
                    literal.append("" if value.value is None else str(value.value))
                else:
                    settle()
                    steps.append(self._write(value))
            elif word in ends:
                settle()
                return steps, content
            else:
                settle()
                steps += self._order(word, content)
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        settle()
        return steps, ""

    def _order(self, word: str, content: str) -> list[Step]:
        if word == "for":
            match = re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", content, re.DOTALL)
            if not match:
                raise TemplateError(content)
            values, (body, _) = self._expression(match[2]), self._block(("endfor",))
            return [self._loop(match[1], values, body)]
        if word == "if":
            return self._choice(content[2:])
        if word == "generation":
            return [self._marked(self._block(("endgeneration",))[0])]
        raise TemplateError(f"unknown or misplaced: {content}")

    def _choice(self, test: str) -> list[Step]:
        condition = self._expression(test)
        then, end = self._block(("elif", "else", "endif"))
        otherwise: list[Step] = []
        if end.startswith("elif"):
            otherwise = self._choice(end[4:])
        elif end == "else":
            otherwise = self._block(("endif",))[0]
        if isinstance(condition, Constant):
            return then if condition.value else otherwise

        def choose(names: Names, output: Output) -> None:
            for step in then if condition(names) else otherwise:
                step(names, output)

        return [choose]

    @staticmethod
    def _write(value: Value) -> Step:
        def write(names: Names, output: Output) -> None:
            if (found := value(names)) is not None:
                output.write(str(found))

        return write

    @staticmethod
    def _loop(name: str, values: Value, body: list[Step]) -> Step:
        def loop(names: Names, output: Output) -> None:
            inner = dict(names)
            for inner[name] in values(names) or ():
                for step in body:
                    step(inner, output)

        return loop

    @staticmethod
    def _marked(body: list[Step]) -> Step:
        def mark(names: Names, output: Output) -> None:
            start = output.size
            for step in body:
                step(names, output)
            output.spans.append((start, output.size))

        return mark

    def _expression(self, source: str) -> Value:
        try:
            return self._value(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(source) from error

    def _value(self, node: ast.expr) -> Value:
        """A closure for the expression, or its constant value if nothing in it varies."""
        match node:
            case ast.Constant(value=str() | int() | float() | None as value):
                return Constant(value)
            case ast.Name(id=name):
                return lambda names: names.get(name)
            case ast.Attribute(value=of, attr=key):
                return self._apply(look_up, self._value(of), Constant(key))
            case ast.Subscript(value=of, slice=key):
                return self._apply(look_up, self._value(of), self._value(key))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in self.filters:
                return self._apply(self.filters[name], self._value(left))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return self._apply(operator.add, self._value(left), self._value(right))
            case ast.UnaryOp(op=ast.Not(), operand=of):
                return self._apply(operator.not_, self._value(of))
            case ast.BoolOp(op=op, values=[first, *others]):
                value = self._value(first)
                pick = (lambda a, b: a and b) if isinstance(op, ast.And) else (lambda a, b: a or b)
                for other in others:
                    value = self._apply(pick, value, self._value(other))
                return value
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARISONS:
                return self._apply(COMPARISONS[type(op)], self._value(left), self._value(right))
        raise TemplateError(f"not in the language: {ast.unparse(node)}")

    @staticmethod
    def _apply(function: Callable, *values: Value) -> Value:
        if all(isinstance(v, Constant) for v in values):
            return Constant(function(*(v.value for v in values)))
        return lambda names: function(*(v(names) for v in values))


TURN, TEXT, END = "[INST]", "[/INST]", "</s>"
CONTROLS = [TURN, TEXT, END]
# Each turn is its role and its text; only what the assistant says is to be learnt.
TEMPLATE = (
    "{% for turn in turns %}" + TURN + "{{ turn.role | escape }}" + TEXT + "{% if turn.role == 'assistant' %}"
    "{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
    + END + "{% endfor %}"
)


def read_turns(formatted: str, controls: Controls) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a transcript in the default format."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, _, text = turn.removeprefix(TURN).partition(TEXT)
        turns.append((controls.unescape(role), controls.unescape(text)))
    return turns


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, controls: list[str] = CONTROLS) -> DataFrame:
    """(conv_id, formatted, learnt) of each conversation in ``conversations`` (conv_id, turn, role, text).

    ``learnt`` holds the (start, end) spans in code points inside generation marks. Turns come in
    order of ``turn``, nulls first, ties by role and text; null roles and texts are empty and
    repeated rows are repeated turns. Rows without a conv_id form one conversation. Tasks read
    their conversations turn by turn and hold one at a time, since a transcript is one value.
    """

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = Template(template, Controls(controls))
        rows = (row for batch in batches for row in zip(batch["key"], batch["role"], batch["text"], strict=True))
        done: list[tuple] = []
        size = 0
        for key, turns in groupby(rows, key=lambda row: row[0]):
            text, spans = compiled.render(turns=({"role": role, "text": said} for _, role, said in turns))
            done.append((key, text, spans))
            size += len(text)
            if size > 4_000_000 or len(done) >= 10_000:
                yield pd.DataFrame(done, columns=["key", "formatted", "learnt"])
                done, size = [], 0
        yield pd.DataFrame(done, columns=["key", "formatted", "learnt"])

    # The id travels as text, in which a null stays apart from every number.
    keyed = conversations.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "turn", "role", "text")
    ordered = keyed.repartition("key").sortWithinPartitions("key", "turn", "role", "text").select("key", "role", "text")
    rendered = ordered.mapInPandas(render, "key string, formatted string, learnt array<struct<start:bigint,end:bigint>>")
    return rendered.select(F.expr("try_cast(key AS bigint)").alias("conv_id"), "formatted", "learnt")


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """What can be read back from transcripts in the default format: their turns and the learnt text."""

    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def read(formatted: pd.Series, learnt: pd.Series) -> pd.DataFrame:
        controls, rows = Controls(CONTROLS), []
        for text, spans in zip(formatted, learnt, strict=True):
            turns = read_turns(text, controls)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            loss = "".join(controls.unescape(text[s["start"] : s["end"]]) for s in spans)
            digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
            rows.append((len(turns), digest(said), len(loss), digest(loss), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return transcripts.select("conv_id", read("formatted", "learnt").alias("r")).select("conv_id", "r.*")


def format_and_read_back(conversations: DataFrame) -> DataFrame:
    """Format every conversation in the default format and report what the transcripts hold."""
    return transcript_digests(format_conversations(conversations))
