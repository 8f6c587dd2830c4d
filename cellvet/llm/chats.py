"""Bring chat records of many layouts into one training format, with a mask for the loss.

Chat data come as prompts with answers, as instructions with inputs, or as lists of messages, each with
field names of its own. A record's layout is recognised by a fingerprint, the hash of all its nested
field paths; that selects a declared mapping, which turns the record into turns of a role and a text.

A turn is written as ``<|role|>assistant<|text|>Hello<|end|>`` and a line break. In roles and texts, each
backslash is doubled and ``<|`` becomes ``<\\|``, so no text can open or close a turn, and every text can be
read back exactly. Turns of one conversation are put together in their order by a task that reads them
one by one, so that a very long conversation takes no more memory than a piece of it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from cellvet.udf import ship_by_value

ship_by_value(__name__)

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"
TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)
#: The role whose texts a model learns to write.
LEARNED = "assistant"


@dataclass(frozen=True)
class Layout:
    """How records with certain fields give turns.

    Either ``each`` names a list of messages with the fields ``role`` and ``text``, or ``turns`` names the
    role and the fields of each turn in order (the non-empty ones are joined by a blank line). ``roles``
    renames roles.
    """

    each: str | None = None
    role: str = "role"
    text: str = "content"
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def fingerprints(self) -> set[int]:
        if self.each is None:
            return {fingerprint({f for _, fields in self.turns for f in fields})}
        return {fingerprint({f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"}), fingerprint({f"{self.each}[0]"})}

    def read(self, record: dict) -> list[tuple[str | None, str | None]]:
        if self.each is not None:
            found = [(m.get(self.role), m.get(self.text)) for m in record[self.each]]
        else:
            found = [(role, "\n\n".join(t for f in fields if (t := plain(record[f])))) for role, fields in self.turns]
        return [(self.roles.get(plain(role), plain(role)), plain(text)) for role, text in found]


LAYOUTS = (
    Layout(each="messages"),
    Layout(each="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout(turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(turns=(("user", ("prompt",)),)),
    Layout(turns=(("assistant", ("response",)),)),
)


def plain(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all nested fields; ``[]`` stands for any place in a list, ``[0]`` for an empty list."""
    if isinstance(value, dict) and value:
        return {p for name, v in value.items() for p in field_paths(v, f"{path}.{name}" if path else name)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")} or {f"{path}[0]"}
    return {path}


def fingerprint(paths: set[str]) -> int:
    """A signed 64-bit number for a set of field paths."""
    number = xxh64_intdigest("\n".join(sorted(paths)))
    return number - (number >> 63 << 64)


def read_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, record: str = "record") -> DataFrame:
    """One row per turn: the other columns of ``records``, then ``layout, place, role, text``.

    ``record`` names a column of JSON objects. ``layout`` is the fingerprint of the record's fields and
    ``place`` counts its turns from 0. Records of an undeclared layout, without turns, or that are null or no
    JSON object come back once with null ``place``, ``role`` and ``text`` (null ``layout`` for the last two),
    so they can be counted and a layout added. Texts and roles that are no strings are written as JSON.
    Columns of the input with the new names are replaced.
    """
    by_fields = {f: layout for layout in layouts for f in layout.fingerprints()}
    new = T.StructType.fromDDL("layout long, place int, role string, text string").fields
    kept = [f for f in records.schema if f.name.lower() not in {record.lower(), *(n.name for n in new)}]

    def turns_of(text: str | None) -> list[tuple]:
        try:
            value = json.loads(text or "null")
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return [(None, None, None, None)]
        own = fingerprint(field_paths(value))
        found = by_fields[own].read(value) if own in by_fields else []
        return [(own, place, *turn) for place, turn in enumerate(found)] or [(own, None, None, None)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *turn) for row, text in enumerate(batch[record].to_pylist()) for turn in turns_of(text)]
            columns = [list(c) for c in zip(*found)] or [[] for _ in range(5)]
            rows = batch.take(pa.array(columns[0], pa.int64()))
            types = (pa.int64(), pa.int32(), pa.string(), pa.string())
            turns = [pa.array(c, t) for c, t in zip(columns[1:], types, strict=True)]
            yield pa.record_batch([rows[f.name] for f in kept] + turns, [f.name for f in [*kept, *new]])

    return records.mapInArrow(read, T.StructType([*kept, *new]))


def escape(text: Column) -> Column:
    """Text in which no mark can occur; null as empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text) if "\\" in text else text


def format_chats(turns: DataFrame, chat: str, order: Sequence[str], piece_chars: int = 1 << 22) -> DataFrame:
    """``chat, piece, formatted, loss``: the conversations of ``turns`` in the training format.

    ``turns`` has ``role`` and ``text`` (see ``read_turns``); ``chat`` names the column that tells
    conversations apart (null is one of its own), ``order`` those that order their turns. Equal ones are
    ordered by role and text, and repeated rows are turns of their own. ``loss`` lists the ``start`` and
    ``stop`` (in code points) of the texts that a model learns to write. A conversation is one row with
    ``piece`` 0; only one of over ``piece_chars`` characters is cut, between turns, into rows that follow each
    other. One whose only rows have a null ``place`` has no turns and an empty text.
    """
    present = F.col("place").isNotNull() if "place" in turns.columns else F.lit(True)
    cells = turns.select(
        F.col(f"`{chat}`").alias("chat"), F.struct(*[F.col(f"`{c}`") for c in order]).alias("at"),
        F.when(present, escape(F.col("role"))).alias("role"), escape(F.col("text")).alias("text"),
    )
    ordered = cells.repartition("chat").sortWithinPartitions("chat", "at", "role", "text").select("chat", "role", "text")
    kind = turns.schema[chat].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        chat_id, piece, parts, loss, size = None, -1, [], [], 0  # piece -1: no conversation yet
        for batch in batches:
            schema = schema or pa.schema([
                ("chat", batch.schema.field("chat").type), ("piece", pa.int32()), ("formatted", pa.string()),
                ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            ])
            done = []
            for own, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if piece < 0 or own != chat_id or size > piece_chars:
                    if piece >= 0:
                        done.append((chat_id, piece, "".join(parts), loss))
                    piece = piece + 1 if piece >= 0 and own == chat_id else 0
                    chat_id, parts, loss, size = own, [], [], 0
                if role is None:
                    continue
                head = f"{ROLE}{role}{TEXT}"
                if role == LEARNED:
                    loss.append({"start": size + len(head), "stop": size + len(head) + len(text)})
                parts += head, text, END
                size += len(head) + len(text) + len(END)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(list(zip(*done)) or [[]] * 4, schema)], schema=schema)
        if piece >= 0:
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip((chat_id, piece, "".join(parts), loss), schema)], schema=schema)

    out = ordered.mapInArrow(write, f"chat {kind}, piece int, formatted string, loss array<struct<start: long, stop: long>>")
    return out.withColumnRenamed("chat", chat)


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def digest_chats(formatted: DataFrame, chat: str) -> DataFrame:
    """What the formatted conversations say when read back, as counts and SHA-256 digests.

    ``formatted`` comes straight from ``format_chats``, whose rows are in order. Returns per conversation
    ``n_turns``; ``turns_sha256`` over role, line break, text and line break of each turn; ``loss_chars`` and
    ``loss_sha256`` of all text under the loss mask; ``formatted_chars``.
    """
    kind = formatted.schema[chat].dataType.simpleString()
    names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n_turns, turns, loss_chars, learned, chars = None, 0, None, 0, None, 0
        for batch in batches:
            done = []
            for chat_id, piece, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if piece == 0:
                    if turns:
                        done.append((own, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars))
                    own, n_turns, turns, loss_chars, learned, chars = chat_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0
                for role, words in parse_chat(text):
                    n_turns += 1
                    turns.update(f"{role}\n{words}\n".encode())
                for span in loss:
                    words = unescape(text[span["start"] : span["stop"]])
                    loss_chars += len(words)
                    learned.update(words.encode())
                chars += len(text)
            yield table(done, batch.schema.field(0).type)
        if turns:
            yield table([(own, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars)], batch.schema.field(0).type)

    def table(rows: list[tuple], first: pa.DataType) -> pa.RecordBatch:
        types = (first, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names=["chat", *names])

    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    digests = formatted.select(F.col(f"`{chat}`").alias("chat"), "piece", "formatted", "loss").mapInArrow(read, f"chat {kind}, {columns}")
    return digests.withColumnRenamed("chat", chat)
