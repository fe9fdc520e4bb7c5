"""The cheapest repair of conversations whose turns are lost, blank, repeated, cut short or of the wrong role.

A repaired conversation may open with a system message, and then user and assistant take
turns, the user first and the assistant last. What a repair costs depends only on the
roles and faults of the messages, a short signature that many conversations share. All
different signatures are therefore read from their ends, in the order of their ends: they
form a word graph whose nodes stand for what is still to come, and a tail that signatures
have in common is worked out once, for each state of the grammar. Nodes whose answers
are the same are one node, so the graph stays small however many conversations there are.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frequent_keys import join_counted
from starmart.workspace import area

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Grammar: by the role before (none at the start), the roles that may follow, by initial.
FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
LAST = ("", "a")
STATES = tuple(FOLLOW)
# Costs of changing a role, of an added and of a deleted message, and of keeping one that is cut short.
RENAME, INSERT, DELETE, CUT = 2, 2, 3, 1
# A message in a signature is its role's initial, or OTHER, in upper case if cut short; or it has to go.
OTHER, GO = "o", "X"

# Cost, edit and next state for each state.
Node = tuple[tuple[int, str, str], ...]


def _with_inserts(node: dict) -> Node:
    """The best moves once messages may be added before the next one."""
    for _ in STATES:
        for state in STATES:
            for role in FOLLOW[state].replace("s", ""):
                node[state] = min(node[state], (INSERT + node[role][0], "I", role))
    return tuple(node[s] for s in STATES)


END = _with_inserts({s: (0 if s in LAST else 1 << 30, "", s) for s in STATES})


@lru_cache(maxsize=None)
def _node(symbol: str, costs: tuple[int, ...]) -> tuple[int, Node]:
    """The node of a message before a tail with these ``costs`` by state: its least cost, and its moves with what they cost more.

    Each edit leads from a state to one other, so of equally cheap repairs the one whose edits come first
    in the alphabet is found by comparing the first edit alone. There are few different arguments.
    """
    after = dict(zip(STATES, costs, strict=True))
    cut = CUT if symbol.isupper() else 0
    node = {}
    for state in STATES:
        moves = [(DELETE + after[state], "D", state)]
        if symbol != GO:
            moves += [(RENAME + cut + after[role], "R", role) for role in FOLLOW[state].replace("s", "")]
            if symbol.lower() in FOLLOW[state]:
                moves.append((cut + after[symbol.lower()], "K", symbol.lower()))
        node[state] = min(moves)
    best = _with_inserts(node)
    least = min(cost for cost, _, _ in best)
    return least, tuple((cost - least, edit, state) for cost, edit, state in best)


def cheapest_repairs(reversed_signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits (Keep, Rename, Delete, Insert) of each signature, given from the end, best in sorted order."""
    before, path = "", [(0, END)]
    for signature in reversed_signatures:
        del path[len(os.path.commonprefix([before, signature])) + 1:]
        for symbol in signature[len(path) - 1:]:
            total, node = path[-1]
            least, node = _node(symbol, tuple(cost for cost, _, _ in node))
            path.append((total + least, node))
        before = signature
        edits, state, left = [], "", len(signature)
        cost = path[left][0] + path[left][1][0][0]
        while edit := path[left][1][STATES.index(state)][1]:
            state = path[left][1][STATES.index(state)][2]
            edits.append(edit)
            left -= edit != "I"
        yield cost, "".join(edits)


def _repairs(signatures: DataFrame) -> DataFrame:
    """``cost`` and ``audit`` of each different ``signature``."""

    def repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(cheapest_repairs(batch["tail"]), columns=["cost", "audit"])
            yield pd.concat([batch.reset_index(drop=True), found], axis=1)

    ordered = signatures.select(F.reverse("signature").alias("tail"), "copies") \
        .repartitionByRange("tail").sortWithinPartitions("tail")
    return ordered.mapInPandas(repairs, "tail string, copies bigint, cost bigint, audit string").select(
        F.reverse("tail").alias("signature"), "copies", "cost", "audit")


class _Repaired:
    """Hash of a conversation's repaired text, message by message."""

    def __init__(self, conversation, audit: str):
        self.conversation, self.edits = conversation, iter(audit)
        self.role, self.hash = "", hashlib.sha256()

    def _put(self, role: str | None, text: str) -> None:
        role = role if role is not None else "assistant" if self.role == "u" else "user"
        self.hash.update((("\n" if self.role else "") + f"{role}:{text}").encode())
        self.role = role[0]

    def message(self, role: str, text: str) -> None:
        while (edit := next(self.edits)) == "I":
            self._put(None, "")
        if edit != "D":
            self._put(role if edit == "K" else None, text)

    def end(self) -> str:
        for _ in self.edits:
            self._put(None, "")
        return self.hash.hexdigest()


def _hashes(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation. Each one's audit is read before its messages, in order."""
    kind = messages.schema["id"].dataType.simpleString()
    rows = audits.select("id", F.lit(False).alias("is_message"), F.lit(None).cast(messages.schema["turn"].dataType)
                         .alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text")).unionByName(
        messages.select("id", F.lit(True).alias("is_message"), "turn", "role", "text"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None

        def result(done, like):
            return pa.RecordBatch.from_arrays([pa.array([d.conversation for d in done], like),
                                               pa.array([d.end() for d in done], pa.string())],
                                              ["id", "repaired_sha256"])
        for batch in batches:
            done = []
            for key, is_message, role, text in zip(*(batch.column(c).to_pylist() for c in
                                                     ("id", "is_message", "role", "text")), strict=True):
                if is_message:
                    open_.message(role, text)
                else:
                    done += [open_] if open_ else []
                    open_ = _Repaired(key, text)
            like = batch.schema.field("id").type
            yield result(done, like)
        if open_:
            yield result([open_], like)

    return rows.repartition("id").sortWithinPartitions("id", "is_message", "turn", "role", "text").mapInArrow(
        hashes, f"id {kind}, repaired_sha256 string")


def repair_conversations(messages: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    Returns ``id``, ``gaps`` (turns missing between the first and last), the messages that are ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no end of a sentence), each counted under
    the first of these that holds, ``illegal`` (neighbours whose roles can't follow each other), ``cost``,
    ``audit`` (the edits' initials: Keep, Rename to user or assistant, Delete, Insert an empty message) and
    ``repaired_sha256`` of the repaired messages as ``role:text`` lines. Blank and duplicate messages are
    always deleted. Of equally cheap repairs the first in the alphabet is taken.

    Messages without a turn come first; those of one turn are ordered by role and text. Null roles and
    texts count as empty, and messages with a null id are one conversation. Repeated rows are duplicates.
    An empty table gives an empty result, and further columns are ignored. A conversation is read in one
    task, but only its roles and faults are held in memory.
    """
    folder = area(messages.sparkSession, "conversation_repair", uuid.uuid4().hex)
    rows = messages.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                           *(F.coalesce(F.col(c), F.lit("")).alias(name)
                             for name, c in (("role", role_column), ("text", text_column))))
    initial, last = F.substring("role", 1, 1), F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    in_order = Window.partitionBy("id").orderBy("turn", "role", "text")
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    follows = F.concat(F.lag(initial).over(in_order), initial)
    judged = rows.repartition("id").select(
        "id", "turn", F.row_number().over(in_order).alias("place"), initial.alias("initial"),
        (~follows.isin("su", "ua", "au")).alias("illegal"),
        F.when(last == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated").alias("fault"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(OTHER)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), GO).when(F.col("fault") == "truncated", F.upper(known)) \
        .otherwise(known)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    signature = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol")))),
                                         lambda m: m["symbol"]), "")
    judged.groupBy("id").agg(
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"), signature.alias("signature")).write.parquet(f"{folder}/judged")
    judged = messages.sparkSession.read.parquet(f"{folder}/judged")

    signatures = judged.groupBy("signature").agg(F.count(F.lit(1)).alias("copies"))
    join_counted(judged, _repairs(signatures), "signature", "copies", judged.count()) \
        .drop("signature", "copies").write.parquet(f"{folder}/repairs")
    repairs = messages.sparkSession.read.parquet(f"{folder}/repairs")
    hashes = _hashes(rows, repairs).withColumnRenamed("id", "hashed")
    return repairs.join(hashes, F.col("id").eqNullSafe(F.col("hashed"))).drop("hashed")
