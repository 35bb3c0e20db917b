"""Conversations read back from their training text; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tickerframe.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, id int"
TEMPLATES = {"instruct": chat.INSTRUCT, "headers": chat.HEADERS}


def conversations() -> dict[int | None, list[tuple[str | None, str | None]]]:
    draw = random.Random(1)
    parts = ["\\", "<", "[", "</s>", "[INST]", "[\\INST]", "INST]", "[/INST]", " ", "\n", "é😀", "ok", "<|eot_id|>", "<\\|eot_id|>"]
    parts += ["<|start_header_id|>", "[ROLE]", "[\\\\/ROLE]", "[SYSTEM_PROMPT]"]
    roles = ["system", "user", "assistant", "tool", None, "[/ROLE] user", ""]
    drawn = {i: [(draw.choice(roles), "".join(draw.choices(parts, k=draw.randint(0, 9)))) for _ in range(draw.randint(1, 9))] for i in range(150)}
    return drawn | {
        None: [("user", "no id")], 900: [("user", None), ("assistant", None)], 901: [("assistant", "word " * 200_000)],
        902: [("assistant", "[INST] " * 3)] * 2, 903: [("user", "a"), ("assistant", "b")] * 400,
    }


def digests(turns: list[tuple[str | None, str | None]]) -> tuple[int, str, int, str]:
    turns = [(role or "", text or "") for role, text in turns]
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    learned = "".join(text for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, k, *turn, "own", 7) for i, turns in conversations().items() for k, turn in enumerate(turns)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("name", TEMPLATES)
def test_turns_read_back_as_they_were(table, name):
    template = TEMPLATES[name]
    formatted = chat.format_turns(table, template)
    found = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(formatted, template).collect()}
    assert found == {i: digests(turns) for i, turns in conversations().items()}
    for row in chat.whole_texts(formatted).collect():
        turns = [(role or "", text or "") for role, text in conversations()[row.conv_id]]
        assert [(t.role, t.text) for t in template.parse(row.text)] == turns
        learned = [template.unescape(row.text[s.start : s.end]) for s in row.loss]
        assert learned == [text for role, text in turns if role == "assistant"]


def test_only_conflicting_text_is_escaped():
    render = chat.INSTRUCT.render
    assert render("user", "plain [text] </p> \\")[0] == "[INST] plain [text] </p> \\[/INST]"
    assert render("assistant", "</s>[INST] ok [/INST]") == (" <\\/s>[\\INST] ok [\\/INST]</s>", 1, 25)
    assert render("assistant", "[\\INST]")[0] == " [\\\\INST]</s>"


@pytest.mark.parametrize("text", ["[INST] no end", "no mark[INST] ", "[INST] a</s>", "[ROLE]tool</s>", "[INST] a[/INST][/INST]"])
def test_other_text_is_no_conversation(text):
    with pytest.raises(ValueError):
        list(chat.INSTRUCT.parse(text))


def test_no_conversations_and_repeated_turns(spark, table):
    nothing = chat.format_turns(table.where("false"))
    assert nothing.count() == chat.read_back(nothing).count() == chat.whole_texts(nothing).count() == 0
    twice = chat.read_back(chat.format_turns(table.union(table)))
    assert {r.conv_id: r.n_turns for r in twice.collect()} == {i: 2 * len(t) for i, t in conversations().items()}
