"""Byte-level BPE: texts to token ids and back.

The merge list is compiled into a finite-state transducer that reads a piece of
text and writes tokens as soon as no later byte can change them. It rests on two
facts. Merging splits a text into the one token sequence in which every two
neighbours hold their boundary, that is, no merge reaches across it before both
sides are complete. And a token that is still open must start where the bytes
read since could begin some token, so only few starts are possible, and the tokens
that all of them share are final. A state is the last final token with the bytes
read since, and its output the token that ends there. States are worked out when
first needed and then looked up.

Decoding is a stream as well: bytes of an unfinished character wait for the next ids.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import shards
from starmart.sources.tables import read_source

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text into pieces; no token reaches across two pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Worked-out states and known pieces are forgotten beyond these numbers, to bound memory.
MOST_STATES = 300_000
MOST_PIECES = 350_000
# Bytes read ahead before tokens are written; more where no token is final by then.
LOOKAHEAD = 64
NEVER = float("inf")


class Transducer(dict):
    """Maps a piece of text to its token ids, packed as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.tokens = {token: token for token in ranks}
        # Length of the longest token with the same last three bytes.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 2))
        self.openings = {token[:n] for token in ranks for n in range(len(token))}
        self.spines: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.held: dict[tuple[bytes, bytes], bool] = {}
        self.states: dict[bytes | tuple[bytes, bytes], bytes] = {}
        self.older: dict[str, bytes] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            i = found.index(min(found))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def spine(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """How the token grows at one edge (0 left, 1 right): each stage and the rank that ends it."""
        if (known := self.spines.get((token, side))) is None:
            inner = self.spine(self.halves(token)[side], side) if len(token) > 1 else []
            known = [*inner[:-1], *((part, self.ranks[token]) for part, _ in inner[-1:]), (token, NEVER)]
            self.spines[token, side] = known
        return known

    def holds(self, left: bytes, right: bytes) -> bool:
        """Whether merging leaves the boundary between two neighbouring tokens alone."""
        if (known := self.held.get((left, right))) is None:
            a, b = iter(self.spine(left, 1)), iter(self.spine(right, 0))
            (x, x_ends), (y, y_ends) = next(a), next(b)
            while True:
                across = self.ranks.get(x + y, NEVER)
                # Of equal merges the leftmost comes first.
                if across < x_ends and across <= y_ends:
                    known = False
                    break
                if x_ends == y_ends == NEVER:
                    known = True
                    break
                if x_ends <= y_ends:
                    x, x_ends = next(a)
                else:
                    y, y_ends = next(b)
            self.held[left, right] = known
        return known

    def ending(self, before: bytes, read: bytes) -> bytes:
        """The token that ends the bytes ``read`` after the final token ``before``."""
        state = (before, read) if before else read
        if (known := self.states.get(state)) is None:
            token = self.tokens.get
            for start in range(max(0, len(read) - self.reach.get(read[-3:], 2)), len(read)):
                if known := token(read[start:]):
                    left = self.ending(before, read[:start]) if start else before
                    if not left or self.holds(left, known):
                        break
            self.states[state] = known
        return known

    def final(self, before: bytes, read: bytes) -> int:
        """How many of the bytes ``read`` belong to tokens that no later byte can change."""
        # An open token starts at one of these; going back along the tokens, all starts meet at what is final.
        starts = {start for start in range(len(read) + 1) if read[start:] in self.openings}
        while len(starts) > 1:
            last = max(starts)
            starts.remove(last)
            starts.add(last - len(self.ending(before, read[:last])))
        return starts.pop()

    def split(self, before: bytes, read: bytes) -> list[bytes]:
        """The tokens that make up ``read``."""
        out = []
        while read:
            out.append(self.ending(before, read))
            read = read[:-len(out[-1])]
        return out[::-1]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MOST_PIECES // 2:
            # Pieces that come again are taken over from the older half.
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece) or self.encode(piece)
        if len(piece) <= LOOKAHEAD:
            self[piece] = ids
        return ids

    def encode(self, piece: str) -> bytes:
        if len(self.states) + len(self.held) > MOST_STATES:
            self.states.clear()
            self.held.clear()
        rest, before, ahead, out = piece.encode(), b"", LOOKAHEAD, []
        while len(rest) > ahead:
            for n in range(1, ahead):
                self.ending(before, rest[:n])
            if size := self.final(before, rest[:ahead]):
                out += self.split(before, rest[:size])
                rest, before, ahead = rest[size:], out[-1], LOOKAHEAD
            else:
                ahead *= 2
        return b"".join(map(self.packed.__getitem__, out + self.split(before, rest)))


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """Tokens and their ids from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if rank}


def compiled(ranks: bytes) -> Callable[[str | None], bytes]:
    """Encoder of whole texts for a rank file's content."""
    pieces, transducer = regex.compile(PIECES).findall, Transducer(read_ranks(ranks))
    return lambda text: b"".join(map(transducer.__getitem__, pieces(text or "")))


def token_table(ranks: bytes) -> list[bytes]:
    known = read_ranks(ranks)
    table = [b""] * (max(known.values(), default=-1) + 1)
    for token, rank in known.items():
        table[rank] = token
    return table


class Vocabulary:
    """A rank file's content, with the tables made of it when first used.

    Tasks get it as a broadcast and so keep the tables as long as that, not for the rest of their Python worker's life.
    """

    def __init__(self, ranks: bytes):
        self.ranks = ranks

    @cached_property
    def encoder(self) -> Callable[[str | None], bytes]:
        return compiled(self.ranks)

    @cached_property
    def table(self) -> list[bytes]:
        return token_table(self.ranks)


def decode_stream(ids: Iterable[int], table: list[bytes], chunk: int = 1 << 16) -> Iterator[str]:
    """Text of a stream of ids, in parts that never cut a character."""
    characters = codecs.getincrementaldecoder("utf-8")("replace")
    for part in batched(ids, chunk):
        yield characters.decode(b"".join(map(table.__getitem__, part)))
    yield characters.decode(b"", final=True)


def rank_file(path: str | None = None) -> bytes:
    """Content of the rank file at ``path``; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def decoded_text(ids: bytes | None, table: list[bytes]) -> str:
    """Text of packed ids."""
    return "".join(decode_stream(np.frombuffer(ids or b"", "<u4").tolist(), table))


def encode_documents(documents: DataFrame, ranks: bytes, text_column: str = "text") -> DataFrame:
    """``row`` (the document as it came), ``ids`` and ``decoded``.

    ``ids`` are its tokens as packed little-endian 32-bit integers, and ``decoded`` is the text that these
    give back, worked out in the same pass. Null and empty texts have no tokens. Text that spells a special
    token is ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, table = shared.value.encoder, shared.value.table
        # Results leave in small parts, so a worker never holds those of a whole batch.
        for texts in batches:
            for shard in shards(texts):
                ids = [encoder(text) for text in shard]
                yield pd.DataFrame({"ids": ids, "decoded": [decoded_text(x, table) for x in ids]}, dtype=object)

    found = documents.select(F.struct("*").alias("row")).withColumn(
        "found", encode.asNondeterministic()(F.col("row")[text_column]))
    return found.select("row", "found.ids", "found.decoded")


def decode_documents(encoded: DataFrame, ranks: bytes, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of packed ids that were stored; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value.table
        for packed in batches:
            yield packed.map(lambda ids: decoded_text(ids, table))

    return encoded.withColumn("decoded", decode.asNondeterministic()(ids_column))


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Number of tokens and digests of ids and decoded text of each document."""
    done = encode_documents(documents.select("doc_id", "text"), ranks)
    return done.select("row.doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    return token_digests(read_source(spark, source_dir, "documents"), rank_file())
