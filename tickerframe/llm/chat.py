"""Conversations as training text that reads back as the same turns.

A template marks each turn with control strings. Text that holds such strings
itself would read back as other turns, or end one early. So every rendered
turn is parsed again by the template's grammar and compared with its source;
where they differ, control strings in the text are escaped, until they agree.
Text without control strings stays as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# Put behind the first character of a control string that is text.
ESCAPE = "\\"


@dataclass(frozen=True)
class Turn:
    """A turn read from formatted text; its content, still escaped, lies at ``start`` to ``end``."""

    role: str
    text: str
    start: int
    end: int


@dataclass(frozen=True)
class Template:
    """Marks before and after the text of a turn.

    ``marks`` holds those of known roles. Any other role is written out
    between the first two strings of ``other``, and the third ends the turn.
    ``controls`` are the strings that a tokenizer reads as control tokens;
    all marks consist of these and white space.
    """

    controls: tuple[str, ...]
    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]

    @cached_property
    def control(self) -> re.Pattern[str]:
        return re.compile("|".join(map(re.escape, self.controls)))

    @cached_property
    def escaped(self) -> re.Pattern[str]:
        """Control strings with any number of escapes; taking one out gives the text they stand for."""
        return re.compile("|".join(f"{re.escape(c[0])}{re.escape(ESCAPE)}*{re.escape(c[1:])}" for c in self.controls))

    def escape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(lambda m: m[0].replace(ESCAPE, "", 1), text)

    def render(self, role: str, text: str) -> tuple[str, int, int]:
        """A turn as formatted text, and where in it the text lies."""
        name, content = role, text
        while True:
            if role in self.marks:
                before, after = self.marks[role]
            else:
                before, after = self.other[0] + name + self.other[1], self.other[2]
            formatted = before + content + after
            try:
                read = [(t.role, t.text) for t in self.parse(formatted)]
            except ValueError:
                read = []
            if read == [(role, text)]:
                return formatted, len(before), len(before) + len(content)
            if (name, content) == (self.escape(role), self.escape(text)):
                raise ValueError(f"the template cannot hold a turn of role {role!r}")
            name, content = self.escape(role), self.escape(text)

    def parse(self, formatted: str) -> Iterator[Turn]:
        """The turns of formatted text; a control string in any other place than a mark is an error."""
        at = 0
        while at < len(formatted):
            role, start, after = self._begin(formatted, at)
            end = self._next_control(formatted, start)
            if not formatted.startswith(after, end):
                raise ValueError(f"no end of a turn at {end}")
            yield Turn(role, self.unescape(formatted[start:end]), start, end)
            at = end + len(after)

    def _begin(self, formatted: str, at: int) -> tuple[str, int, str]:
        """Role, begin of the text and mark after it, of the turn that begins at ``at``."""
        for role, (before, after) in self.marks.items():
            if formatted.startswith(before, at):
                return role, at + len(before), after
        before, between, after = self.other
        name = at + len(before)
        end = self._next_control(formatted, name)
        if not formatted.startswith(before, at) or not formatted.startswith(between, end):
            raise ValueError(f"no turn begins at {at}")
        return self.unescape(formatted[name:end]), end + len(between), after

    def _next_control(self, formatted: str, at: int) -> int:
        found = self.control.search(formatted, at)
        if not found:
            raise ValueError(f"no control string after {at}")
        return found.start()


# Control strings of two common families of chat models.
INSTRUCT = Template(
    controls=("<s>", "</s>", "[INST]", "[/INST]", "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]", "[ROLE]", "[/ROLE]"),
    marks={"system": ("[SYSTEM_PROMPT] ", "[/SYSTEM_PROMPT]"), "user": ("[INST] ", "[/INST]"), "assistant": (" ", "</s>")},
    other=("[ROLE]", "[/ROLE] ", "</s>"),
)
HEADERS = Template(
    controls=("<|begin_of_text|>", "<|end_of_text|>", "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>"),
    marks={},
    other=("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"),
)


def format_turns(
    conversations: DataFrame,
    template: Template = INSTRUCT,
    learned: tuple[str, ...] = ("assistant",),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``(id_col, turn_col, formatted, loss_start, loss_end)`` for every row, a turn of a conversation.

    A conversation's training text is its ``formatted`` in the order of turns,
    with nothing between. Code points ``loss_start`` to ``loss_end`` of a turn
    are what a model learns to write; both are NULL for roles that are not
    ``learned``. A NULL text or role counts as empty. Repeated rows are turns
    of their own, further columns are ignored, and an empty table gives an
    empty result. Rows are formatted where they lie, so a conversation may
    have any number of turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (batch.column(c).to_pylist() for c in ("role", "text"))
            rows = [(f, s, e) if r in learned else (f, None, None) for r, t in zip(roles, texts) for f, s, e in [template.render(r, t)]]
            formatted, start, end = zip(*rows) if rows else [()] * 3
            columns = [pa.array(formatted, pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("turn"), *columns], FORMATTED)

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = conversations.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:2]]
    found = rows.mapInArrow(run, ", ".join([*kinds, "formatted string, loss_start int, loss_end int"]))
    return found.withColumnsRenamed({"id": id_col, "turn": turn_col})


FORMATTED = ["id", "turn", "formatted", "loss_start", "loss_end"]


def whole_texts(formatted: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """``(id_col, text, loss)``: each conversation in one text, with the spans ``(start, end)`` of code points to learn.

    Takes the result of :func:`format_turns`. Rows with the same turn are put in the order of their text.
    """
    turns = F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), "formatted", "loss_start", "loss_end")))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(seen, turn):
        span = F.struct((seen["at"] + turn["loss_start"]).alias("start"), (seen["at"] + turn["loss_end"]).alias("end"))
        spans = F.when(turn["loss_start"].isNull(), seen["spans"]).otherwise(F.array_append(seen["spans"], span))
        return F.struct((seen["at"] + F.length(turn["formatted"])).alias("at"), spans.alias("spans"))

    return formatted.groupBy(id_col).agg(turns.alias("turns")).select(
        id_col, F.array_join("turns.formatted", "").alias("text"), F.aggregate("turns", first, add)["spans"].alias("loss")
    )


def read_back(
    formatted: DataFrame, template: Template = INSTRUCT, id_col: str = "conv_id", turn_col: str = "turn"
) -> DataFrame:
    """What the formatted turns of :func:`format_turns` say, one row for each conversation.

    ``turns_sha256`` is the digest of role, line feed, text and line feed of
    each turn, and ``loss_sha256`` that of the text under the loss mask;
    ``loss_chars`` counts the latter's code points and ``formatted_chars`` those of the
    formatted text. Compared with the same figures of the source they
    prove that nothing was lost. Turns pass by in order, so that a
    conversation of any length takes little memory.
    """

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conversation, turns in groupby(rows, key=lambda row: row[0]):
            said, learned, n_turns, n_learned, n_formatted = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, start, end in turns:
                for turn in template.parse(text):
                    said.update(f"{turn.role}\n{turn.text}\n".encode())
                    n_turns += 1
                under_mask = "" if start is None else template.unescape(text[start:end])
                learned.update(under_mask.encode())
                n_learned += len(under_mask)
                n_formatted += len(text)
            yield conversation, n_turns, said.hexdigest(), n_learned, learned.hexdigest(), n_formatted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in batched(conversations(batches), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], READ)

    in_order = formatted.repartition(id_col).sortWithinPartitions(id_col, turn_col, "formatted")
    rows = in_order.select(F.col(id_col).alias("id"), "formatted", "loss_start", "loss_end")
    id_type = rows.schema["id"].dataType
    kinds = [to_arrow_type(id_type), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(run, f"id {id_type.simpleString()}, {schema}").withColumnRenamed("id", id_col)


READ = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
