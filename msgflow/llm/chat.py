"""Format conversations as training examples: one per reply, with all turns before it.

Every assistant turn becomes an example of its own.  Its text holds all preceding turns as
context, and only the reply itself is trainable: loss_start and loss_end mark its characters.
Turns after the last reply are kept in a final example without trainable characters, so the
examples of a conversation always hold all of it.

The template marks each turn with ``<|turn|>role``, a line break, the text and ``<|end|>``.
Texts may contain anything, control strings of this or other templates included: those are
broken up by a backslash after their first character, and backslashes are doubled, which
``unescape`` takes back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgflow.llm.tables import map_arrow

TURN, END = "<|turn|>", "<|end|>"
#: What tokenizers may read as control tokens: our own marks and those of common templates.
CONTROL_STRINGS = ["<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"]
REPLY_ROLE = "assistant"

#: Formatted characters that a batch of several examples may hold; a longer example is a batch of its own.
_BATCH_CHARS = 4_000_000
_EXAMPLE = pa.schema(
    [("conv_id", pa.int64()), ("example", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())]
)
_DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)

_CONTROL = re.compile("(?=" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")(.)", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(re.escape(TURN) + r"((?:\\.|[^\\\n])*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where its escaped text starts and ends in it."""
    head = TURN + escape(role).replace("\n", "\\\n") + "\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted example, as they were before formatting."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, example (0, 1, ... in each conversation), formatted,
    loss_start and loss_end, in characters.  ``conversations`` has the columns conv_id, turn,
    role and text.

    Turns are taken by turn number; equal numbers by role, then text, nulls first.  Null
    roles and texts are empty.  Rows without conv_id are conversations of a single turn, equal
    ones of as many turns as there are.  A conversation is built in one task, as each of its
    last examples holds all of it; its examples follow each other.  Other columns are ignored."""
    key = F.struct("conv_id", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).alias("alone"))
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = conversations.groupBy(key.alias("key")).agg(turns.alias("turns")).select("key.conv_id", "turns.role", "turns.text")
    return map_arrow(grouped, _build, "conv_id long, example long, formatted string, loss_start long, loss_end long")


def _build(conversations: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows, chars = [], 0
    for conversation in zip(*conversations.columns, strict=True):
        conv_id, roles, texts = (value.as_py() for value in conversation)
        for number, (formatted, start, end) in enumerate(_examples(roles, texts)):
            if rows and chars + len(formatted) > _BATCH_CHARS:
                yield _batch(rows, _EXAMPLE)
                rows, chars = [], 0
            rows.append((conv_id, number, formatted, start, end))
            chars += len(formatted)
    if rows:
        yield _batch(rows, _EXAMPLE)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _examples(roles: list[str | None], texts: list[str | None]) -> Iterator[tuple[str, int, int]]:
    context = ""
    for i, (role, text) in enumerate(zip(roles, texts, strict=True)):
        turn, start, end = format_turn(role or "", text or "")
        before, context = len(context), context + turn
        if role == REPLY_ROLE:
            yield context, before + start, before + end
        elif i == len(roles) - 1:
            yield context, len(context), len(context)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text: conv_id,
    n_turns, turns_sha256 (over role and text of each turn, a line break after either),
    loss_chars and loss_sha256 (over all trainable text, unescaped) and formatted_chars.

    ``examples`` is what ``reply_examples`` returned, in that order: they are read one at a
    time, and an example that does not follow its predecessor is an error."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, last, number = None, None, -1
        loss, loss_chars, chars = hashlib.sha256(), 0, 0

        def row() -> tuple:
            turns = read_turns(last)
            whole = hashlib.sha256()
            for role, text in turns:
                whole.update(f"{role}\n{text}\n".encode())
            return conv_id, len(turns), whole.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            rows = []
            for example in zip(*batch.columns, strict=True):
                new_id, new_number, formatted, start, end = (value.as_py() for value in example)
                if new_number == 0:
                    if last is not None:
                        rows.append(row())
                    conv_id, loss, loss_chars, chars = new_id, hashlib.sha256(), 0, 0
                elif (new_id, new_number) != (conv_id, number + 1):
                    raise ValueError(f"example {new_number} of conversation {new_id} does not follow the one before it")
                reply = unescape(formatted[start:end])
                loss.update(reply.encode())
                last, number = formatted, new_number
                loss_chars, chars = loss_chars + len(reply), chars + len(formatted)
            if rows:
                yield _batch(rows, _DIGEST)
        if last is not None:
            yield _batch([row()], _DIGEST)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return examples.select("conv_id", "example", "formatted", "loss_start", "loss_end").mapInArrow(digest, schema)
