"""Chat formatting: records of many layouts become turns, and turns become marked training text.

A layout says which nested fields it reads and how they turn into (role, text)
pairs. A record's fingerprint is a hash of the paths of all fields that it fills in;
it selects the layout, also where some of the layout's fields are null. So one table may mix prompts with completions,
instructions with outputs, and message lists, as a reader of mixed JSON files
returns them.

Each turn is formatted by itself as ``<|role|>text<|end|>`` and a newline, and a
conversation's training text is its turns in order. Inside roles and texts the
control strings of this and other common templates are broken up by a backslash,
which parsing removes again. The loss mask covers the texts of assistant turns.

Turns stay rows in sorted order, so a conversation of any length is streamed and
never has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Strings that mark turns here or in other templates; none survives inside a formatted text.
CONTROL = ["<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_ANY_CONTROL = "|".join(re.escape(c[0]) + f"(?={re.escape(c[1:])})" for c in CONTROL)


def _turn(role: Column | str, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role).alias("role"), text.alias("text"))


@dataclass(frozen=True)
class Layout:
    """``fields`` tell the layout from others; ``turns`` makes a list of (role, text) from a record."""

    fields: tuple[str, ...]
    turns: Callable[[], Column]


LAYOUTS = [
    Layout(("messages.role", "messages.content"),
           lambda: F.transform("messages", lambda m: _turn(m["role"], m["content"]))),
    Layout(("conversations.from", "conversations.value"),
           lambda: F.transform("conversations", lambda m: _turn(
               F.when(m["from"] == "human", "user").when(m["from"] == "gpt", "assistant").otherwise(m["from"]), m["value"]))),
    Layout(("instruction", "input", "output"),
           lambda: F.array(_turn("user", F.concat_ws("\n\n", "instruction", "input")), _turn("assistant", F.col("output")))),
    Layout(("instruction", "output"),
           lambda: F.array(_turn("user", F.col("instruction")), _turn("assistant", F.col("output")))),
    Layout(("prompt", "completion"),
           lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("completion")))),
    Layout(("turn", "role", "text"), lambda: F.array(_turn(F.col("role"), F.col("text")))),
]


def field_paths(schema: T.StructType, prefix: str = "") -> set[str]:
    """Dotted paths of all leaf fields; a list's elements share its path."""
    paths = set()
    for field in schema.fields:
        kind = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else field.dataType
        name = prefix + field.name
        paths |= field_paths(kind, f"{name}.") if isinstance(kind, T.StructType) else {name}
    return paths


def _column(path: str) -> str:
    return path.split(".")[0]


def _paths_filled(layout: Layout, read: list[str], or_none: bool) -> set[str]:
    """What the paths of a record in this layout may be, some of its columns being null."""
    columns = sorted({_column(field) for field in layout.fields})
    return {"|".join(field for field in read if _column(field) in there)
            for n in range(0 if or_none else 1, len(columns) + 1) for there in combinations(columns, n)}


def canonical_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """``(conv_id, turn, role, text)`` of all records.

    Records need a ``conv_id``; one row per turn keeps its own ``turn``, other
    layouts number their turns from 0. Other columns are ignored. Null texts are
    turns too. A record that fills in fields of several layouts is read by the first
    of them. One that fills in none has no turns, unless the table has only one layout.
    """
    there = field_paths(records.schema)
    usable = [layout for layout in layouts if set(layout.fields) <= there]
    if not usable:
        raise ValueError("the table has no known conversation layout")

    read = sorted({field for layout in usable for field in layout.fields})
    filled = F.array_compact(F.array(*[F.when(F.col(_column(f)).isNotNull(), F.lit(f)) for f in read]))
    fingerprint, known, turns = F.xxhash64(F.array_join(filled, "|")), set(), []
    for layout in usable:
        own = _paths_filled(layout, read, or_none=len(usable) == 1) - known
        known |= own
        turns.append(F.when(fingerprint.isin([F.xxhash64(F.lit(paths)) for paths in sorted(own)]), layout.turns()))
    if len(usable) > 1:
        turns += [F.when(F.arrays_overlap(filled, F.array(*map(F.lit, layout.fields))), layout.turns()) for layout in usable]
    turns = F.coalesce(*turns)
    number = F.col("place").cast("long")
    if LAYOUTS[-1] in usable:  # one row per turn
        number = F.col("turn").cast("long") if len(usable) == 1 else F.coalesce(F.col("turn").cast("long"), number)
    own_turn = [F.col("turn")] if "turn" in records.columns else []
    return (records.select("conv_id", *own_turn, F.posexplode(turns).alias("place", "said"))
            .select("conv_id", number.alias("turn"), "said.role", "said.text"))


def _escaped(text: Column) -> Column:
    known = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(known, f"({_ANY_CONTROL})", r"$1\\")


def format_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, formatted, loss_start, loss_length)``, sorted by conversation and turn within partitions.

    All turns of a conversation are in one partition. ``loss_start`` and
    ``loss_length`` give the characters of ``formatted`` that count for the loss; the
    length is 0 except for assistant turns. Null roles and texts are empty, null
    turns come first, and turns with equal numbers are ordered by role and text.
    """
    head = F.concat(F.lit("<|"), _escaped(F.col("role")), F.lit("|>"))
    text = _escaped(F.col("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "turn", F.concat(head, text, F.lit("<|end|>\n")).alias("formatted"),
                    F.char_length(head).alias("loss_start"),
                    F.when(F.col("role") == "assistant", F.char_length(text)).otherwise(0).alias("loss_length")))


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were."""
    role, text = re.fullmatch(r"<\|(.*?)\|>(.*)<\|end\|>\n", formatted, re.DOTALL).groups()
    return unescape(role), unescape(text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def summarise(formatted: DataFrame) -> DataFrame:
    """Reads formatted turns back: per conversation, digests of its turns and of the text under the loss mask.

    Needs rows in the order in which ``format_turns`` leaves them.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def closed() -> tuple:
            conv, n, turns, loss_chars, loss, chars = now
            return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            for conv, line, start, length in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if now is None or now[0] != conv:
                    if now is not None:
                        done.append(closed())
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_turn(line)
                learned = unescape(line[start:start + length])
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                now[3] += len(learned)
                now[4].update(learned.encode("utf-8", "replace"))
                now[5] += len(line)
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate(kinds)], names=names)
            done = []
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(closed(), kinds)], names=names)

    return formatted.select(F.col("conv_id").cast("long"), "formatted", "loss_start", "loss_length").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
