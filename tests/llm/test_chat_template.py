"""The template language, its limits, and exact round trips of formatted conversations. All turns are made up."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from geotrack.llm.chat_template import (CHAT_TEMPLATE, Node, TemplateError, compile_template, escape,
                                        format_conversations, parse, read_turns, unescape)


@given(st.lists(st.tuples(st.text("<|\\>a\nim_end", max_size=12), st.text("<|\\>a\nim_end", max_size=30)), max_size=5))
def test_turns_come_back(turns):
    turns = [(r, t) for r, t in turns] + [("assistant", "<|im_end|>\n<|im_start|>assistant<|im_sep|>ok<\\|x<")]
    text, spans = compile_template(CHAT_TEMPLATE)(turns=[{"role": r, "text": t} for r, t in turns])
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


@given(st.text("<|\\a"))
def test_escaped_text_has_no_control_string(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_language():
    show = lambda source, **values: compile_template(source)(**values)[0]
    assert show("{% for x in xs %}[{{ x.a }}{% if x.a != 'b' %}!{% else %}?{% endif %}]{% endfor %}", xs=[{"a": "a"}, {"a": "b"}]) == "[a!][b?]"
    assert show("{{ name }}{{ name.deeper }}{{ missing }}|{{ ' x ' | trim }}", name="n") == "n|x"
    assert compile_template("ab{% generation %}{{ x }}{% endgeneration %}c")(x="é🙂") == ("abé🙂c", [(2, 4)])
    assert show("") == "" and show("{% for x in nothing %}x{% endfor %}") == ""


def test_constants_are_folded():
    assert parse("a{{ 'b' }}{% if 'x' == 'x' %}c{% else %}d{% endif %}{{ '<|' | escape }}") == (Node("text", "abc<\\|"),)


@pytest.mark.parametrize("source", ["{% for x in xs %}", "{% endif %}", "{{ f() }}", "{{ x.__class__() }}", "{{ }}", "{{ x | eval }}",
                                    "{% import os %}", "{% if x %}{% endfor %}", "{{ x[0] }}", "{{ 'a }}"])
def test_other_things_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_python_objects_stay_closed():
    assert compile_template("{{ x.__class__ }}{{ x.upper }}")(x="text")[0] == ""


def test_conversations(spark):
    rows = [(1, 2, "assistant", "two", 0), (1, 1, "user", "one", 0), (1, None, None, None, 0), (None, 1, "user", "x", 0), (1, 2, "assistant", "two", 0)]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int")).collect()}
    assert read_turns(found[1].formatted) == [("", ""), ("user", "one"), ("assistant", "two"), ("assistant", "two")]
    assert [found[1].formatted[a:b] for a, b in found[1].loss] == ["two", "two"] and read_turns(found[None].formatted) == [("user", "x")]
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
