"""Byte-level BPE encoding in linear time, and decoding, from a file of token ranks.

A sequence of tokens is the one that merging gives exactly when every two neighbours in it are: merging their joined
bytes gives those two tokens again. So a piece of text is encoded by taking the longest token at each place,
checking it against its neighbour, and stepping back where no token fits. All tokens at all places come from one
Aho-Corasick pass, in which each byte is a Latin-1 character.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, cached_property, partial

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources import read_table

#: Pieces of text that are encoded separately; the rank files are made for this pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Entries each worker remembers, of pieces and of neighbours, before it starts afresh.
REMEMBERED = 150_000
#: Rows that leave a worker at a time, since ids take more room than text.
ROWS = 500


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # the last full ``pieces``, from which those met again move on
        self.neighbours: dict[tuple[int, int], bool] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all tokens in a piece; only encoding needs it."""
        automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        automaton.make_automaton()
        return automaton

    def merge(self, data: bytes) -> list[int]:
        """Encode by definition: join the adjacent pair of lowest rank until none is a token."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, a: int, b: int) -> bool:
        """Whether merging leaves tokens ``a`` and ``b`` side by side."""
        known = self.neighbours.get((a, b))
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            known = self.neighbours[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """Tokens of one piece of text, as merging would give."""
        if data in self.ranks:
            return [self.ranks[data]]
        found: list[list[tuple[int, int]]] = [[] for _ in range(len(data) + 1)]
        for last, (rank, size) in self.automaton.iter(data.decode("latin-1")):
            found[last + 1 - size].append((rank, last + 1))  # shorter tokens come first
        out: list[int] = []
        steps: list[tuple[int, int]] = []
        dead = set()
        at, choice = 0, len(found[0]) - 1
        while at < len(data):
            while choice >= 0:
                rank, end = found[at][choice]
                if end not in dead and (not out or self.fits(out[-1], rank)):
                    break
                choice -= 1
            if choice >= 0:
                out.append(rank)
                steps.append((at, choice))
                at, choice = end, len(found[end]) - 1
            else:
                dead.add(at)
                at, choice = steps.pop()
                out.pop()
                choice -= 1
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; special tokens are plain text."""
        pieces, known, out = self.pieces, self.pieces.get, []
        for piece in self.split(text or ""):
            ids = known(piece)
            if ids is None:
                if len(pieces) >= REMEMBERED:
                    self.older, self.pieces = pieces, {}
                    pieces, known = self.pieces, self.pieces.get
                ids = self.older.pop(piece, None) or np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
                if len(piece) <= 64:
                    pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_coder = cache(ByteBpe)


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), ROWS):
            yield frame.iloc[at:at + ROWS]


def _encoded(frames: Iterator[pd.DataFrame], ranks) -> Iterator[pd.DataFrame]:
    coder = _coder(ranks.value)
    for frame in _slices(frames):
        yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "ids": [coder.encode(t) for t in frame["text"]]})


def _decoded(frames: Iterator[pd.DataFrame], ranks) -> Iterator[pd.DataFrame]:
    coder = _coder(ranks.value)
    for frame in _slices(frames):
        yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "ids": frame["ids"],
                            "decoded": [coder.decode(ids) for ids in frame["ids"]]})


def _round_trip(frames: Iterator[pd.DataFrame], ranks) -> Iterator[pd.DataFrame]:
    return _decoded(_encoded(frames, ranks), ranks)


def _ranks(spark: SparkSession, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit).

    ``ranks_path`` is a rank file the driver can read; by default the one in the folder ``TOKENIZER_DIR``. Null and empty texts
    have no ids; every input row gives one row, repeated ones and null ids too; other columns are ignored.
    """
    ranks = _ranks(docs.sparkSession, ranks_path)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        partial(_encoded, ranks=ranks), "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary, UTF-8 of the text) to the rows of ``encode_documents``."""
    ranks = _ranks(encoded.sparkSession, ranks_path)
    return encoded.select("doc_id", "ids").mapInPandas(
        partial(_decoded, ranks=ranks), "doc_id long, ids binary, decoded binary")


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``decode_documents(encode_documents(docs))`` in one pass, with one Python worker a task instead of two."""
    ranks = _ranks(docs.sparkSession, ranks_path)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        partial(_round_trip, ranks=ranks), "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame) -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of the text decoded from them."""
    return encode_and_decode(docs).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every whole text of ``documents``; digests show that both agree with other tools."""
    return token_digests(read_table(spark, tables_dir, "documents"))
