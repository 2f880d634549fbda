"""Chat records of any layout to one training text with a loss mask, in DataFrame functions alone.

A record is a variant.  Its nested field paths are hashed to a fingerprint, which
selects a declarative mapping from that layout to canonical turns.  The turns are
written between control strings; control strings inside texts are escaped, and
``read_back`` restores every turn exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Openings of the control strings of this and other common templates; a backslash
# after the first character takes their meaning away.
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How one record layout becomes turns.

    ``example`` is a JSON record with the layout's fields.  ``turns`` is SQL over the
    variant ``record`` that gives an array of (role, text).
    """

    name: str
    example: str
    turns: str


def _messages(field: str, role: str, text: str) -> str:
    kind = f"array<struct<{role}:string,{text}:string>>"
    return f"transform(variant_get(record, '$.{field}', '{kind}'), m -> struct(m.{role} AS role, m.{text} AS text))"


def _pairs(*fields: tuple[str, str]) -> str:
    turns = ", ".join(f"struct('{role}' AS role, variant_get(record, '$.{field}', 'string') AS text)" for role, field in fields)
    return f"array({turns})"


_INSTRUCTION = ("array(struct('user' AS role, concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'), "
                "nullif(variant_get(record, '$.input', 'string'), '')) AS text), "
                "struct('assistant' AS role, variant_get(record, '$.output', 'string') AS text))")

LAYOUTS = (
    Layout("turn rows", '{"turns": [{"role": "", "text": ""}]}', _messages("turns", "role", "text")),
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', _messages("messages", "role", "content")),
    Layout("conversations", '{"conversations": [{"from": "", "value": ""}]}', _messages("conversations", "`from`", "value")),
    Layout("prompt and response", '{"prompt": "", "response": ""}', _pairs(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt and completion", '{"prompt": "", "completion": ""}', _pairs(("user", "prompt"), ("assistant", "completion"))),
    Layout("system, prompt and response", '{"system": "", "prompt": "", "response": ""}',
           _pairs(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("instruction and output", '{"instruction": "", "output": ""}', _pairs(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction, input and output", '{"instruction": "", "input": "", "output": ""}', _INSTRUCTION),
)


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths; the types of its values don't matter."""
    shape = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\(\d+, ?\d+\))?", "")
    return F.xxhash64(shape)


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def records_from_rows(rows: DataFrame) -> DataFrame:
    """``conv_id`` and the variant ``record`` of conversations that are kept one turn a row.

    Turns are ordered by number (null last), then role and text, so that repeated
    numbers have one order; repeated rows stay.  A null role or text counts as empty.
    """
    part = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts")).select(
        "conv_id", F.expr("to_variant_object(named_struct('turns', transform(parts, p -> named_struct('role', p.role, 'text', p.text))))").alias("record"))


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Training text and loss mask of every record.

    ``records`` has ``conv_id`` and the variant ``record``.  Returns ``conv_id``,
    ``layout``, ``formatted`` and ``loss_spans``, the (start, end) of each assistant
    text in ``formatted`` in code points, end exclusive.  Null texts are empty.  A
    record whose layout is unknown, or null, keeps its row: its layout is null, its
    text empty.
    """
    mark = fingerprint(F.col("record"))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        same = mark == fingerprint(F.parse_json(F.lit(layout.example)))
        name, turns = F.when(same, layout.name).otherwise(name), F.when(same, F.expr(layout.turns)).otherwise(turns)
    found = records.select("conv_id", name.alias("layout"), F.coalesce(turns, F.array().cast(TURNS)).alias("turns"))
    blocks = F.transform("turns", lambda t: F.struct(
        t.role.alias("role"), F.concat(F.lit(TURN), escape(F.coalesce(t.role, F.lit(""))), F.lit(TEXT)).alias("head"),
        escape(F.coalesce(t.text, F.lit(""))).alias("body")))
    spans = F.aggregate("blocks", F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans")), lambda seen, b: F.struct(
        (seen.at + F.length(b["head"]) + F.length(b["body"]) + len(END)).alias("at"),
        F.when(b["role"] == "assistant", F.concat(seen["spans"], F.array(F.struct(
            (seen.at + F.length(b["head"])).alias("start"), (seen.at + F.length(b["head"]) + F.length(b["body"])).alias("end")))))
        .otherwise(seen["spans"]).alias("spans")))
    return found.select("conv_id", "layout", blocks.alias("blocks")).select(
        "conv_id", "layout", F.array_join(F.transform("blocks", lambda b: F.concat(b["head"], b["body"], F.lit(END))), "").alias("formatted"),
        spans["spans"].alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != "")
    return F.transform(blocks, lambda b: F.struct(
        unescape(F.substring_index(b, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(b, TEXT, -1), END, 1)).alias("text")))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
