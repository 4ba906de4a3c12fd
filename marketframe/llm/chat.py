"""Format conversations of differing layouts for training, and read them back.

Chat data sets come as rows of turns, lists of messages, prompt and response,
or instruction, input and output. The nested field paths of a data set's
schema are hashed; the hash selects a declared mapping to canonical turns.
One template then marks the turns and tells which characters the loss counts.
"""

from __future__ import annotations

import functools
import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """``paths``: the fields that mark the layout. ``turns``: SQL for an array of
    (role, text) from one row; or, where each row is one turn, for (turn, role, text)."""

    paths: tuple[str, ...]
    turns: str
    row_is_turn: bool = False


LAYOUTS = (
    Layout(("role", "text", "turn"), "struct(cast(turn as long) as turn, role, text)", row_is_turn=True),
    Layout(("messages[].content", "messages[].role"), "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout(("conversations[].from", "conversations[].value"), "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))"),
    Layout(("prompt", "response"), "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))"),
    Layout(("instruction", "output"), "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))"),
    Layout(("input", "instruction", "output"), "array(struct('user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text), struct('assistant' as role, output as text))"),
)


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}
KNOWN_PATHS = {path for layout in LAYOUTS for path in layout.paths}


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves of a schema, ``[]`` standing for the elements of an array."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return field_paths(kind.elementType, prefix + "[]") if isinstance(kind, T.ArrayType) else [prefix]


def layout_of(schema: T.StructType) -> Layout:
    """The declared layout of a schema. Fields that no layout uses don't count; if the
    rest belongs to several layouts at once, the first one declared whose fields are all there holds."""
    paths = set(field_paths(schema)) & KNOWN_PATHS
    if found := BY_FINGERPRINT.get(fingerprint(paths)):
        return found
    for layout in LAYOUTS:
        if paths.issuperset(layout.paths):
            return layout
    raise ValueError(f"no chat layout has the fields {field_paths(schema)}")


def canonical_turns(df: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``turns`` (array of role and text), one row per conversation.

    Null roles and texts become empty. Rows of turns are put in order of turn,
    then role and text, a missing turn number first; repeated rows stay.
    """
    layout = layout_of(df.schema)
    rows = df.select(F.col(id_col).cast("long").alias("conv_id"), F.expr(layout.turns).alias("turns"))
    if layout.row_is_turn:
        rows = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turns")).alias("turns"))
    clean = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>") if not layout.row_is_turn else F.array().cast("array<struct<turn:bigint,role:string,text:string>>")), lambda t: F.struct(F.coalesce(t.role.cast("string"), F.lit("")).alias("role"), F.coalesce(t.text.cast("string"), F.lit("")).alias("text")))
    return rows.select("conv_id", clean.alias("turns"))


# The template. A control string inside a text gets a backslash after its first
# sign, one more than it has there already, so taking one away restores the text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = r"(/?s>|/?INST\]|/?SYS>|/?<?SYS>>|\|)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_chats(frames: list[DataFrame], trained_role: str = "assistant") -> DataFrame:
    """Conversations of all ``frames``, whatever their layouts, as training texts.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, the 0-based starts and
    lengths in code points of what the loss counts: the texts of ``trained_role``.
    A conversation without turns gives an empty text.
    """
    turns = functools.reduce(DataFrame.unionByName, [canonical_turns(df) for df in frames])
    # Each escaped turn, then where it starts: lengths add up along the conversation.
    marked = F.transform("turns", lambda t: F.struct(t.role.alias("role"), F.concat(F.lit(TURN), escaped(t.role), F.lit(TEXT)).alias("head"), escaped(t.text).alias("body")))
    rows = turns.select("conv_id", marked.alias("parts"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        body = done["at"] + F.length(part["head"])
        span = F.array(F.struct(body.cast("long").alias("start"), F.length(part["body"]).cast("long").alias("length")))
        spans = F.when(part["role"] == trained_role, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((body + F.length(part["body"]) + len(END)).cast("long").alias("at"), spans.alias("spans"))

    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return rows.select("conv_id", formatted.alias("formatted"), F.aggregate("parts", start, step)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    parts = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda p: p.startswith(TURN))
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substr(p, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescaped(F.substr(p, F.locate(TEXT, p) + len(TEXT))).alias("text")))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Turn count, digests of the turns and of the trained text, all read back from the formatted texts."""
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
