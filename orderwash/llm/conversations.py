"""Repair conversations so that user and assistant take turns, at the least cost.

A repaired conversation is empty, or has one system message at most, followed by one or more pairs of a user and an
assistant message.  Roles are told by their first letter.  To get there, messages are kept, given another role,
deleted or inserted.

How far a conversation has been read and the last role written make up an item.  Each item and an edit of the next
message lead to another one, whose cost and edits are those of the item with the edit added.  An agenda
always takes up the item with the lowest cost, then the least edits in ASCII order.  No item gets cheaper or less by
adding an edit, so an item is settled when it is taken up, as in Knuth's generalisation of Dijkstra's algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What edits cost, and what a truncated message that stays costs.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: The roles that may follow each role; the empty one stands for the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
#: Messages whose edits are searched at once.
BLOCK = 64

Item = tuple[int, str, str]  # cost, edits, last role


def lightest_edits(messages: str, items: tuple[Item, ...], last: bool) -> list[Item]:
    """The cheapest way from some of ``items`` over all messages to each last role, or to a finished conversation if ``last``.

    A message is its role's first letter, in upper case if it is truncated, or ``x`` if it has to go.
    """
    agenda = [(cost, edits, 0, role) for cost, edits, role in items]
    heapify(agenda)
    settled, ends = set(), []
    while agenda:
        cost, edits, place, role = heappop(agenda)
        if (place, role) in settled:
            continue
        settled.add((place, role))
        if place == len(messages):
            if not last:
                ends.append((cost, edits, role))
            elif role in ("", "a"):
                return [(cost, edits, role)]
        else:
            heappush(agenda, (cost + DELETE, edits + "D", place + 1, role))
        for after in FOLLOWS[role]:
            if place < len(messages) and messages[place] != "x":
                extra = TRUNCATED if messages[place].isupper() else 0
                if messages[place].lower() == after:
                    heappush(agenda, (cost + extra, edits + "K", place + 1, after))
                if after in NAMES:
                    heappush(agenda, (cost + extra + RENAME, edits + "R", place + 1, after))
            if after in NAMES:
                heappush(agenda, (cost + INSERT, edits + "I", place, after))
    return ends


_remembered = lru_cache(20_000)(lightest_edits)


class _Conversation:
    """Faults and edits of one conversation, whose messages are added in order."""

    def __init__(self, key):
        self.key = key
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.role = None
        self.open: list[str] = []
        self.items: tuple[Item, ...] = ((0, "", ""),)
        self.settled: list[str] = []

    def add(self, turn: int | None, role: str, fault: str | None) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        self.illegal += self.role is not None and self.role + role not in ("su", "ua", "au")
        self.role = role
        if fault:
            self.faults[fault] += 1
        kind = "x" if fault in ("blank", "duplicate") else role if role in ("s", "u", "a") else "o"
        if len(self.open) == BLOCK:
            self._search(False)
        self.open.append(kind.upper() if fault == "truncated" else kind)

    def _search(self, last: bool) -> None:
        few = sum(len(edits) for _, edits, _ in self.items) <= 4 * BLOCK
        found = (_remembered if few else lightest_edits)("".join(self.open), self.items, last)
        # What all ways have in common is settled.
        common = len(commonprefix([edits for _, edits, _ in found]))
        self.settled.append(found[0][1][:common])
        self.items = tuple((cost, edits[common:], role) for cost, edits, role in found)
        self.open = []

    def report(self) -> dict:
        self._search(True)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"id": self.key, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.items[0][0], "audit": "".join(self.settled)}


def _in_order(messages: DataFrame, *first: str) -> DataFrame:
    """All messages of a conversation in one partition, by turn; those of one turn by role and text."""
    return messages.repartition("id").sortWithinPartitions("id", *first, F.asc_nulls_first("turn"), "role", "text")


def _type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _named(conversations: DataFrame, id_col: str) -> DataFrame:
    return conversations.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _fault() -> Column:
    """The first fault of a message: nothing but white space, the same as an earlier one, or no sentence mark at its end."""
    same = Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    text = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    return (F.when(text == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
            .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))


def plan_repairs(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    ``conversations`` has ``turn``, ``role`` and ``text``; null roles and texts count as empty, and messages without a turn come
    first.  Returns ``gaps`` (missing turns), the messages that are ``blank``, ``duplicate`` or ``truncated`` (by the first that
    applies), ``illegal`` (neighbours whose roles may not follow each other), ``cost``, and ``audit``, the first letters of the edits
    keep, rename, delete and insert in order.  Blank and duplicate messages have to be deleted; a truncated one that
    stays costs extra.  Messages are read as a stream, so that a conversation of any length fits into memory but for its audit.
    """
    messages = _named(conversations, id_col).repartition("id").withColumn("fault", _fault())
    narrow = _in_order(messages).select("id", "turn", F.left("role", F.lit(1)).alias("letter"), "fault")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, of_id = None, [], None

        def reports() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(done, pa.schema([("id", of_id), *[(c, pa.int64()) for c in counts], ("audit", pa.string())]))

        for batch in batches:
            of_id = batch["id"].type
            for key, turn, role, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or key != now.key:
                    done += [now.report()] if now else []
                    now = _Conversation(key)
                now.add(turn, role, fault)
            if done:
                yield reports()
                done = []
        if now:
            done = [now.report()]
            yield reports()

    return narrow.mapInArrow(planned, f"`{id_col}` {_type_of(narrow, 'id')}, {', '.join(f'{c} long' for c in counts)}, audit string")


def repair(conversations: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The messages of the repaired conversations: ``place`` from 0, ``role``, ``text`` and ``edit``.

    ``plans`` comes from ``plan_repairs`` over the same rows.  Each conversation's messages come one after another, in order, in one partition.
    """
    messages = _named(conversations, id_col).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select(F.col(id_col).alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = _in_order(messages.union(edits), F.desc_nulls_last(F.col("audit").isNotNull()))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, ""
        for batch in batches:
            kept = []
            for key, role, text, edits in zip(*(batch[c].to_pylist() for c in ("id", "role", "text", "audit"))):
                if edits is None:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        role = role if edit == "K" else NAMES[FOLLOWS[last][-1]]
                        kept.append((key, place, role, text, edit))
                        last, place = role[:1], place + 1
                else:
                    audit, at, place, last = edits, 0, 0, ""
                # Inserted messages follow the one before them.
                while audit[at:at + 1] == "I":
                    role = NAMES[FOLLOWS[last][-1]]
                    kept.append((key, place, role, "", "I"))
                    last, place, at = role[0], place + 1, at + 1
            columns = zip(*kept) if kept else [[]] * 5
            kinds = [batch["id"].type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=[id_col, "place", "role", "text", "edit"])

    return rows.mapInArrow(repaired, f"`{id_col}` {_type_of(rows, 'id')}, place long, role string, text string, edit string")


def digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``sha256`` of each conversation that ``repair`` returns: its messages as ``role:text``, joined by line breaks."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, kind = None, None, None
        for batch in batches:
            done, kind = [], batch[id_col].type
            for new, place, role, text in zip(*(batch[c].to_pylist() for c in (id_col, "place", "role", "text"))):
                if place == 0:
                    done += [(key, digest.hexdigest())] if digest else []
                    key, digest = new, sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done])], names=[id_col, "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([digest.hexdigest()])], names=[id_col, "sha256"])

    return repaired.mapInArrow(hashed, f"`{id_col}` {_type_of(repaired, id_col)}, sha256 string")
