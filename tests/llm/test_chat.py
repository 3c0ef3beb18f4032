"""Chat templates and their round trip.  All turns are made up for the tests."""

import hashlib

import pytest

from roadlake.llm import chat


def render(template, messages):
    return "".join(p[0] for p in chat.compile_template(template)({"messages": iter(messages)}) if p)


def test_templates_render():
    messages = [("user", " hi "), ("assistant", "ho")]
    assert render("<{% for message in messages %}{% if loop.first %}{{ 'A' + 'B' }}{% else %}, {% endif %}"
                  "{{ message.text | trim }}{% if loop.last and not (message.role == 'user') %}!{% endif %}{% endfor %}>",
                  messages) == "<ABhi, ho!>"


def test_constants_are_folded():
    nodes = chat.parse("a{{ 'b' + 'c' }}{% if 'x' == 'y' %}no{% else %}d{% endif %}")
    assert chat.fold_nodes(nodes, str) == [("text", "abcd")]


@pytest.mark.parametrize("template", ["{{ message.__class__ }}", "{{ open('x') }}", "{% if 'a' %}", "{% endfor %}", "{{ 'a' 'b' }}",
                                      "{% for x in y %}{% endfor %}", "{{ 'a' | system }}", "{{ }}", "{% else %}"])
def test_anything_else_is_refused(template):
    with pytest.raises(chat.TemplateError):
        chat.compile_template(template)


def test_conversations_read_back_unchanged(spark):
    control = "</s>[INST] \\ <\\/s>[\\\\/INST]</s"
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 1, "assistant", None), (2, None, None, "x"),
            (2, 5, "assistant", "é🙂\n"), (None, 0, "assistant", ""), (3, 0, "[INST]", "y" * 100_000)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, part string, n int")
    found = {r.conv_id: r for r in chat.read_turns(chat.format_conversations(table)).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, r in found.items():
        own = sorted((x for x in rows if x[0] == conv_id), key=lambda x: (-1 if x[1] is None else x[1], x[2] or "", x[3] or ""))
        learned = "".join(x[3] or "" for x in own if x[2] == "assistant")
        turns = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own)
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(turns.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.format_conversations(table.limit(0)).count() == 0
