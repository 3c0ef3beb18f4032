"""Chat formatting: templates that turn conversations into training text and mark the parts
that a model learns from.

A template is text with tags:

    {{ value }}                                  puts a value in
    {% for message in messages %} ... {% endfor %}
    {% if value %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     the text in here is learned

Values are 'strings', message.role, message.text, loop.first and loop.last, joined by ==, !=,
+, not, and, or (loosest last), and filtered by ``| escape`` or ``| trim``.  Nothing else can
be named or called, so a template from anywhere is safe to run.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks role, text and end of each turn, whatever the roles; answers are learned.
TURNS = ("{% for message in messages %}[INST]{{ message.role | escape }}[/INST]"
         "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
         "{% else %}{{ message.text | escape }}{% endif %}</s>{% endfor %}")
#: The strings that give a formatted text its structure.
CONTROLS = ("[INST]", "[/INST]", "</s>")
NAMES = ("message.role", "message.text", "loop.first", "loop.last")

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
WORD = re.compile(r"\s*(?:'([^']*)'|(==|!=|[+|()]|[\w.]+))")


class TemplateError(ValueError):
    """The template isn't in the language."""


def _escaper(controls: tuple[str, ...]) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that escape and unescape control strings in a text.

    Escaping puts one more backslash behind the first character of a control string, and of
    one that has backslashes there already.  So none is left whole, and it can be undone.
    """
    heads = {c[0] for c in controls}
    if any(len(c) < 2 or heads & set(c[1:]) or "\\" in c for c in controls):
        raise ValueError("the first character of a control string may not occur elsewhere in one")
    found = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\*(?={re.escape(c[1:])})" for c in controls))
    return (lambda text: found.sub(lambda m: m[0] + "\\", text)), (lambda text: found.sub(lambda m: m[0][1:], text))


def _expression(source: str) -> tuple:
    """A syntax tree of ``(kind, ...)`` tuples."""
    words, at = [], 0
    while source[at:].strip():
        found = WORD.match(source, at)
        if not found:
            raise TemplateError(f"not a value: {source.strip()}")
        words.append(("'", found[1]) if found[2] is None else (found[2], None))
        at = found.end()
    words.append(("", None))

    def take(*kinds: str) -> str | None:
        return words.pop(0)[0] if words[0][0] in kinds else None

    def single() -> tuple:
        kind, text = words.pop(0)
        if kind == "'":
            tree = ("constant", text)
        elif kind == "(":
            tree = binary(0)
            if not take(")"):
                raise TemplateError(f"no closing bracket: {source.strip()}")
        elif kind in NAMES:
            tree = ("name", kind)
        else:
            raise TemplateError(f"unknown name: {kind or source.strip()}")
        while take("|"):
            name = take("escape", "trim")
            if not name:
                raise TemplateError(f"unknown filter: {words[0][0]}")
            tree = (name, tree)
        return tree

    def binary(level: int) -> tuple:
        if level == 4:
            return single()
        if level == 2 and take("not"):
            return ("not", binary(2))
        tree = binary(level + 1)
        while kind := take(*(("or",), ("and",), ("==", "!="), ("+",))[level]):
            tree = (kind, tree, binary(level + 1))
        return tree

    tree = binary(0)
    if words != [("", None)]:
        raise TemplateError(f"more than one value: {source.strip()}")
    return tree


def parse(template: str) -> list[tuple]:
    """The template's syntax tree: a list of ``(kind, ...)`` nodes."""
    nodes: list[tuple] = []
    open_tags: list[tuple[str, list[tuple], tuple]] = []  # kind, the nodes around it, what it has so far
    at = 0
    for tag in TAG.finditer(template):
        nodes.append(("text", template[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            nodes.append(("value", _expression(tag[1])))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "if":
            open_tags.append(("if", nodes, (_expression(rest),)))
            nodes = []
        elif word == "for" and rest.split() == ["message", "in", "messages"] and all(t[0] != "for" for t in open_tags):
            open_tags.append(("for", nodes, ()))
            nodes = []
        elif word == "generation" and not rest:
            open_tags.append(("generation", nodes, ()))
            nodes = []
        elif word == "else" and open_tags and open_tags[-1][0] == "if" and len(open_tags[-1][2]) == 1:
            kind, around, had = open_tags.pop()
            open_tags.append((kind, around, (*had, nodes)))
            nodes = []
        elif open_tags and word == "end" + open_tags[-1][0]:
            kind, around, had = open_tags.pop()
            around.append((kind, *had, nodes))
            nodes = around
        else:
            raise TemplateError(f"unexpected tag: {tag[0]}")
    if open_tags:
        raise TemplateError(f"{open_tags[-1][0]} isn't closed")
    return [*nodes, ("text", template[at:])]


def _evaluate(kind: str, values: list, escape: Callable[[str], str]) -> object:
    if kind == "escape":
        return escape(str(values[0]))
    if kind == "trim":
        return str(values[0]).strip()
    if kind == "not":
        return not values[0]
    a, b = values
    return {"==": a == b, "!=": a != b, "and": a and b, "or": a or b}[kind] if kind != "+" else str(a) + str(b)


def fold(tree: tuple, escape: Callable[[str], str]) -> tuple:
    """A value's tree with all that doesn't depend on the conversation worked out."""
    if tree[0] in ("constant", "name"):
        return tree
    parts = [fold(part, escape) for part in tree[1:]]
    if all(part[0] == "constant" for part in parts):
        return ("constant", _evaluate(tree[0], [part[1] for part in parts], escape))
    return (tree[0], *parts)


def fold_nodes(nodes: list[tuple], escape: Callable[[str], str]) -> list[tuple]:
    """The nodes with constant values as text, decided branches in place of their ``if``, and
    neighbouring texts joined."""
    out: list[tuple] = []
    for kind, *parts in nodes:
        if kind == "value":
            tree = fold(parts[0], escape)
            found = [("text", str(tree[1]))] if tree[0] == "constant" else [("value", tree)]
        elif kind == "if":
            tree, branches = fold(parts[0], escape), [fold_nodes(b, escape) for b in (*parts[1:], [])[:2]]
            found = branches[not tree[1]] if tree[0] == "constant" else [("if", tree, *branches)]
        elif kind == "text":
            found = [(kind, *parts)]
        else:
            found = [(kind, fold_nodes(parts[0], escape))]
        for node in found:
            if node[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + node[1])
            elif node != ("text", ""):
                out.append(node)
    return out


Render = Callable[[dict], Iterator[tuple[str, bool] | None]]


def compile_template(template: str, controls: tuple[str, ...] = CONTROLS) -> Render:
    """A function that renders a conversation: given ``{"messages": iterator of (role, text)}``,
    it yields ``(text, learned)`` parts, and None behind each message.  It holds one message
    ahead at a time, so that conversations may be of any length."""
    escape, _ = _escaper(controls)

    def value(tree: tuple) -> Callable[[dict], object]:
        kind, *parts = tree
        if kind == "constant":
            return lambda scope: parts[0]
        if kind == "name":
            return lambda scope: scope.get(parts[0], "")
        inner = [value(part) for part in parts]
        return lambda scope: _evaluate(kind, [f(scope) for f in inner], escape)

    def block(nodes: list[tuple], learned: bool) -> Render:
        steps = [step(node, learned) for node in nodes]

        def run(scope: dict) -> Iterator:
            for one in steps:
                yield from one(scope)
        return run

    def step(node: tuple, learned: bool) -> Render:
        kind, *parts = node
        if kind == "text":
            return lambda scope: iter([(parts[0], learned)])
        if kind == "value":
            get = value(parts[0])
            return lambda scope: iter([(str(get(scope)), learned)])
        if kind == "generation":
            return block(parts[0], True)
        if kind == "if":
            test, yes, no = value(parts[0]), block(parts[1], learned), block(parts[2], learned)
            return lambda scope: (yes if test(scope) else no)(scope)
        body = block(parts[0], learned)

        def loop(scope: dict) -> Iterator:
            messages, first = iter(scope["messages"]), True
            message = next(messages, None)
            while message is not None:
                after = next(messages, None)
                yield from body(scope | dict(zip(NAMES, (*message, first, after is None), strict=True)))
                yield None
                message, first = after, False
        return loop

    return block(fold_nodes(parse(template), escape), False)


def format_conversations(conversations: DataFrame, template: str = TURNS, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """``conv_id, part, text, learned`` from rows of ``conv_id, turn, role, text``.

    The ``text`` of a conversation's parts, in order of ``part`` (int, from 0), is its formatted
    text; there is a part per message, and ``learned`` has the ``start`` and ``end`` of what is
    learned in it.  Messages come in order of ``turn``, then role and text, nulls first; null
    roles and texts are empty, repeated rows are messages each, and null is a conversation too.
    """
    render = compile_template(template, controls)
    rows = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, part int, text string, learned array<struct<start: int, end: int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa

        def flush(out: list[dict]) -> pa.RecordBatch:
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            types = [id_arrow[0], pa.int32(), pa.string(), spans]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)],
                                              names=["conv_id", "part", "text", "learned"])

        id_arrow: list[pa.DataType] = []

        def messages() -> Iterator[tuple]:
            for batch in batches:
                id_arrow[:] = [batch.schema.field("conv_id").type]
                yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True)

        out: list[tuple] = []
        for conv_id, own in groupby(messages(), key=lambda m: m[0]):
            part, text, spans, size = 0, [], [], 0
            for piece in render({"messages": ((role or "", said or "") for _, role, said in own)}):
                if piece is not None:
                    if piece[1] and piece[0]:
                        spans.append({"start": size, "end": size + len(piece[0])})
                    text.append(piece[0])
                    size += len(piece[0])
                    continue
                out.append((conv_id, part, "".join(text), spans))
                part, text, spans, size = part + 1, [], [], 0
                if len(out) == 1000:
                    yield flush(out)
                    out = []
            if size:
                out.append((conv_id, part, "".join(text), spans))
        if out:
            yield flush(out)

    return rows.mapInArrow(run, schema)


def read_turns(formatted: DataFrame) -> DataFrame:
    """What a text formatted with ``TURNS`` says, read from that text alone, per conversation:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    The digests are of role and text, each with a line end behind, of all turns, and of all
    learned text, both unescaped.  A text of another form raises ValueError.
    """
    _, unescape = _escaper(CONTROLS)
    opening, middle, end = map(re.escape, CONTROLS)
    turn = re.compile(f"{opening}(.*?){middle}(.*?){end}", re.S)
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa

        def parts() -> Iterator[tuple]:
            for batch in batches:
                id_arrow[:] = [batch.schema.field("conv_id").type]
                yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "learned")), strict=True)

        id_arrow: list[pa.DataType] = []
        out = []
        for conv_id, own in groupby(parts(), key=lambda p: p[0]):
            turns, turns_digest, chars, learned_digest, size = 0, hashlib.sha256(), 0, hashlib.sha256(), 0
            for _, text, learned in own:
                at = 0
                while at < len(text):
                    found = turn.match(text, at)
                    if not found:
                        raise ValueError(f"conversation {conv_id} isn't in turns: {text[at:at + 80]}")
                    for said in found.groups():
                        turns_digest.update(f"{unescape(said)}\n".encode())
                    turns, at = turns + 1, found.end()
                for span in learned:
                    said = unescape(text[span["start"]:span["end"]])
                    chars += len(said)
                    learned_digest.update(said.encode())
                size += len(text)
            out.append((conv_id, turns, turns_digest.hexdigest(), chars, learned_digest.hexdigest(), size))
        if out:
            types = [id_arrow[0], pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)],
                                             names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                                    "formatted_chars"])

    return rows.mapInArrow(run, schema)
