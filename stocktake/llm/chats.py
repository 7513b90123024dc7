r"""Conversations of any known layout as text to train on, by built-in functions only.

Sources keep conversations in many shapes: one row a turn, lists of messages, instructions with
an answer. Each shape has a fingerprint, the hash of its nested field paths. It selects a mapping
that says how the fields become turns, so a new source needs a line in ``LAYOUTS`` and no code.

A turn is written as ``### role: text</turn>`` and a line feed. Texts that contain such control
strings get backslashes inside them, and reading takes those out again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


class Layout(NamedTuple):
    """How the fields of a ``record`` become turns: an SQL expression for an array of (turn, role, text)."""

    name: str
    fields: str
    turns: str
    #: Each record is a single turn, and those with the same conversation id belong together.
    by_turn: bool = False


def _messages(field: str, role: str, text: str) -> str:
    return f"transform(record.{field}, (m, i) -> struct(cast(i as bigint) as turn, m.{role} as role, m.{text} as text))"


def _exchange(question: str, answer: str) -> str:
    return f"array(struct(0L as turn, 'user' as role, {question} as text), struct(1L as turn, 'assistant' as role, record.{answer} as text))"


LAYOUTS = (
    Layout("turns", "turn bigint, role string, text string", "array(record)", by_turn=True),
    Layout("messages", "messages array<struct<role: string, content: string>>", _messages("messages", "role", "content")),
    Layout("speakers", "conversations array<struct<from: string, value: string>>", _messages("conversations", "from", "value")),
    Layout("task", "instruction string, input string, output string", _exchange(r"concat_ws('\n\n', record.instruction, nullif(record.input, ''))", "output")),
    Layout("instruction", "instruction string, output string", _exchange("record.instruction", "output")),
    Layout("completion", "prompt string, completion string", _exchange("record.prompt", "completion")),
    Layout("response", "prompt string, response string", _exchange("record.prompt", "response")),
    Layout("question", "question string, answer string", _exchange("record.question", "answer")),
)

#: Other names of the same speakers.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
_TURNS = "array<struct<turn: bigint, role: string, text: string>>"


def field_paths(kind: DataType, above: str = "") -> list[str]:
    """Paths of all innermost fields, like ``messages[].role``."""
    if isinstance(kind, StructType):
        return [path for field in kind for path in field_paths(field.dataType, f"{above}.{field.name}" if above else field.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{above}[]")
    return [above]


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256(",".join(sorted(set(paths))).encode()).hexdigest()


def _layout_paths(layouts: Sequence[Layout]) -> dict[str, list[str]]:
    return {layout.name: field_paths(StructType.fromDDL(layout.fields)) for layout in layouts}


def _table_layout(table: DataFrame, layouts: Sequence[Layout]) -> Layout:
    """The layout of a whole table; further fields that other layouts know don't keep it from being found."""
    paths = _layout_paths(layouts)
    known = set(field_paths(table.schema)) & {p for own in paths.values() for p in own}
    by_print = {fingerprint(paths[layout.name]): layout for layout in layouts}
    inside = [layout for layout in layouts if known.issuperset(paths[layout.name])]
    found = by_print.get(fingerprint(known)) or next(iter(inside), None)
    if found is None:
        raise ValueError(f"no layout of conversations fits the fields {', '.join(table.columns)}")
    return found


def _record_layout(record: Column, layouts: Sequence[Layout]) -> Column:
    """The name of each JSON record's layout, chosen as for tables; null where none fits."""
    paths = _layout_paths(layouts)
    known = sorted({p for own in paths.values() for p in own})
    lists = sorted({p.partition("[].")[0] for p in known if "[]." in p})

    def inner(field: str) -> Column:
        keys = F.json_object_keys(F.get_json_object(record, f"$.{field}[0]"))
        return F.coalesce(F.transform(keys, lambda key: F.concat(F.lit(f"{field}[]."), key)), F.array().cast("array<string>"))

    top = F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))
    present = F.array_sort(F.array_intersect(F.concat(top, *map(inner, lists)), F.array(*map(F.lit, known))))
    by_print = F.create_map(*(F.lit(x) for name, own in paths.items() for x in (fingerprint(own), name)))
    inside = [F.when(F.size(F.array_except(F.array(*map(F.lit, own)), present)) == 0, F.lit(name)) for name, own in paths.items()]
    return F.coalesce(F.element_at(by_print, F.sha2(F.array_join(present, ",").cast("binary"), 256)), *inside)


def _mapped(layout: Layout, record: str) -> Column:
    return F.expr(f"transform(array({record}), record -> cast({layout.turns} as {_TURNS}))[0]")


def _joined(records: DataFrame) -> DataFrame:
    """Records of one turn each, as one row for each conversation."""
    return records.groupBy("conv_id").agg(F.flatten(F.collect_list("turns")).alias("turns"))


def canonical_turns(records: DataFrame, conv_id: str = "conv_id", json: str | None = None, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row for each conversation: ``conv_id`` and its ``turns``, an array of (turn, role, text) in order.

    The fields are the table's columns, or those of the JSON records in the column ``json``, where
    each row may have another layout. Tables of no known layout are refused; JSON records of none
    stay, with null ``turns``.

    Null roles and texts are empty ones. Turns without a number come first, equal numbers go by
    role and text, and repeated rows are repeated turns. Rows by turn without a ``conv_id`` are one
    conversation. An empty table gives no rows. A conversation has to fit a row of a table.
    """
    key = F.col(conv_id).alias("conv_id")
    if json is None:
        layout = _table_layout(records.drop(conv_id), layouts)
        fields = StructType.fromDDL(layout.fields)
        typed = records.select(key, F.struct(*(records[f.name] for f in fields)).cast(fields).alias("record"))
        found = typed.select("conv_id", _mapped(layout, "record").alias("turns"))
        found = _joined(found) if layout.by_turn else found
    else:
        named = records.select(key, F.col(json).alias("json"), _record_layout(F.col(json), layouts).alias("layout"))
        cases = [F.when(F.col("layout") == layout.name, _mapped(layout, f"from_json(json, '{layout.fields}')")) for layout in layouts]
        turns = named.select("conv_id", "layout", F.coalesce(*cases).alias("turns"))
        single = F.coalesce(F.col("layout").isin([layout.name for layout in layouts if layout.by_turn]), F.lit(False))
        found = turns.where(~single).select("conv_id", "turns").unionByName(_joined(turns.where(single)))
    roles = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    ordered = F.transform(
        F.sort_array("turns"),
        lambda t: F.struct(t["turn"].alias("turn"), F.coalesce(roles[t["role"]], t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    return found.select("conv_id", ordered.alias("turns"))


def _escaped(text: Column) -> Column:
    for control, hidden in (("\\", "\\\\"), ("### ", "#\\## "), ("</turn>", "<\\/turn>")):
        text = F.replace(text, F.lit(control), F.lit(hidden))
    return text


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(conversations: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id``, the ``formatted`` text of each conversation, and its ``loss`` mask.

    ``loss`` has an entry for each turn: null, or for turns of the ``learned`` role the ``start``
    and ``length`` of their text, in code points of the formatted turn. Null turns give a null text.
    """
    turns = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit("### "), F.replace(_escaped(t["role"]), F.lit(": "), F.lit(":\\ ")), F.lit(": ")).alias("head"),
            _escaped(t["text"]).alias("body"),
            (t["role"] == learned).alias("learned"),
        ),
    )
    span = "if(t.learned, struct(char_length(t.head) as start, char_length(t.body) as length), null)"
    return conversations.select("conv_id", turns.alias("parts")).select(
        "conv_id",
        F.array_join(F.transform("parts", lambda t: F.concat(t["head"], t["body"], F.lit("</turn>\n"))), "").alias("formatted"),
        F.expr(f"transform(parts, t -> {span})").alias("loss"),
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """The given columns, with the ``turns`` (role, text) read back from ``formatted``, and the ``learned`` text under the mask."""
    parts = F.split("formatted", "</turn>\n")
    read = formatted.withColumn("parts", F.slice(parts, F.lit(1), F.size(parts) - 1))
    role = F.transform("parts", lambda p: F.struct(F.substring_index(F.substr(p, F.lit(5)), ": ", 1).alias("role"), p.alias("part")))
    turns = F.transform(role, lambda t: F.struct(_plain(t["role"]).alias("role"), _plain(F.substr(t["part"], F.char_length(t["role"]) + 7)).alias("text")))
    masked = F.zip_with("parts", "loss", lambda p, m: F.when(m.isNotNull(), _plain(F.substr(p, m["start"] + 1, m["length"]))))
    return read.withColumns({"turns": turns, "learned": F.array_join(masked, "")}).drop("parts")
