"""Format conversations with any chat template and locate each turn in the output."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Render = Callable[[list[dict]], str]

TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Make sure that ``text`` holds no control string: put a backslash after each ``<`` that could begin one."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Exact inverse of ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def mark_turns(messages: list[dict]) -> str:
    """A template that marks turns with ``<|im_start|>`` and ``<|im_end|>`` and escapes such strings in texts.

    Roles stand on one line: their backslashes are doubled and line feeds written as a backslash and ``n``.
    """
    return "".join(f"<|im_start|>{escape(_one_line(m['role']))}\n{escape(m['content'])}<|im_end|>\n" for m in messages)


def _one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from the output of ``mark_turns``."""
    def role(line: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))

    return [(role(line), unescape(text)) for line, text in TURN.findall(formatted)]


def locate_turns(messages: list[dict], render: Render) -> dict:
    """Render ``messages`` turn by turn and find where each turn and its text stand in the output.

    Every prefix of the conversation is rendered.  A turn's span is what its
    prefix adds to the one before it.  Rendering the turn once more with two
    other texts shows which part of the span is the text and which the
    template's.  If an output does not begin with the one before it, the
    template rewrites history: ``rewritten_at`` names the first such turn, and
    no spans are given, since earlier ones no longer hold.
    """
    before, turns = render([]) if messages else "", []
    for n, message in enumerate(messages):
        output = render(messages[:n + 1])
        if not output.startswith(before):
            return {"formatted": render(messages), "turns": [], "rewritten_at": n}
        one, two = (render([*messages[:n], {**message, "content": text}]) for text in "01")
        skip = len(before) if one.startswith(before) and two.startswith(before) else 0
        head = skip + len(os.path.commonprefix([one[skip:], two[skip:]]))
        tail = len(os.path.commonprefix([one[head:][::-1], two[head:][::-1]]))
        turns.append({"role": message["role"], "start": len(before), "end": len(output),
                      "text_start": head, "text_end": max(head, len(output) - tail)})
        before = output
    return {"formatted": before, "turns": turns, "rewritten_at": None}


def format_conversations(rows: DataFrame, render: Render = mark_turns, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``render`` maps messages (``role``, ``content``) to text and is used as a
    black box; see ``locate_turns``.  Returns ``conv_id``, ``formatted``,
    ``turns`` (role and character offsets of each turn and of its text), ``loss``
    (``start``, ``end`` of the texts of ``trained`` roles, the loss mask) and
    ``rewritten_at`` (null unless the template rewrites history; the loss mask
    is then empty).

    Null texts and roles count as empty, turns are ordered by number, null
    first, then role and text; repeated rows are repeated turns; rows without
    conv_id form one conversation.  An empty table gives no rows; other columns
    are ignored.  A conversation is formatted as a whole and must fit in a task.
    """
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content")))).alias("messages"))

    def formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [locate_turns([{"role": m["role"], "content": m["content"]} for m in messages], render)
                     for messages in frame["messages"]]
            yield pd.DataFrame({
                "conv_id": frame["conv_id"], "formatted": [x["formatted"] for x in found], "turns": [x["turns"] for x in found],
                "loss": [[{"start": t["text_start"], "end": t["text_end"]} for t in x["turns"] if t["role"] in trained] for x in found],
                "rewritten_at": pd.array([x["rewritten_at"] for x in found], dtype="Int32")})

    span = "start int, end int"
    return whole.mapInPandas(formatted, f"""conv_id {rows.schema['conv_id'].dataType.simpleString()}, formatted string,
        turns array<struct<role string, {span}, text_start int, text_end int>>, loss array<struct<{span}>>, rewritten_at int""")
