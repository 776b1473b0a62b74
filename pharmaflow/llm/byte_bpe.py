"""Byte-level BPE of whole texts by a published vocabulary, and back.

A text is cut into pieces by the vocabulary's split pattern. Each partition encodes its distinct pieces with
recursive DuckDB queries: rows of (piece, position, token) join the table of merges, and every piece merges its
lowest-ranked pair, from left to right, until no pair is left. Decoding puts the bytes of all ids in order.

Token ids are kept as little-endian unsigned 32-bit integers in one binary value per text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.llm.common import read

#: The split pattern of the vocabulary, with white space as Unicode defines it spelled out for Java.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
           r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
#: Encoded pieces that a worker remembers, pieces in one query, and texts handled at a time.
REMEMBERED = 600_000
PIECES_AT_ONCE = 20_000
ROWS_AT_ONCE = 1_000

#: Every way to make a token of two others; the result's id is the rank.
MERGES = """
SELECT a.id AS first, b.id AS second, t.id AS merged
FROM (SELECT id, code, unnest(range(1, strlen(code) // 2)) AS cut FROM tokens) t
JOIN tokens a ON a.code = left(t.code, 2 * t.cut)
JOIN tokens b ON b.code = substr(t.code, 2 * t.cut + 1)
"""

#: ``place`` numbers the bytes of all pieces, so a token's right neighbour starts at ``place + width``. In a run of
#: equal tokens that could all merge with their right neighbour, every other one does.
ENCODE = """
WITH RECURSIVE state AS (
    SELECT piece, place, token, 1 AS width, false AS done FROM symbols
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT a.piece, a.place, a.width, b.place AS right_place, a.width + b.width AS both, m.merged
            FROM state a
            JOIN state b ON b.place = a.place + a.width AND b.piece = a.piece
            JOIN merges m ON m.first = a.token AND m.second = b.token
            WHERE NOT a.done
        ), best AS MATERIALIZED (
            SELECT piece, min(merged) AS merged FROM pairs GROUP BY piece
        ), numbered AS (
            SELECT pairs.*, place - width * row_number() OVER (PARTITION BY piece ORDER BY place) AS run
            FROM pairs JOIN best USING (piece, merged)
        ), joins AS MATERIALIZED (
            SELECT * FROM numbered
            QUALIFY row_number() OVER (PARTITION BY piece, run ORDER BY place) % 2 = 1
        )
        SELECT s.piece, s.place, coalesce(j.merged, s.token), coalesce(j.both, s.width), best.piece IS NULL
        FROM state s
        LEFT JOIN best ON best.piece = s.piece
        LEFT JOIN joins j ON j.place = s.place
        WHERE NOT s.done AND s.place NOT IN (SELECT right_place FROM joins)
    )
)
SELECT piece, token FROM state WHERE done ORDER BY place
"""


def _take(data: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen segments of ``data``, one after the other, and where each ends; ``lengths`` are those of all."""
    starts, sizes = (np.cumsum(lengths) - lengths)[chosen], lengths[chosen]
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)], ends


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per row; ``ends`` are in bytes and start with 0."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)),
                                                             pa.py_buffer(np.ascontiguousarray(data))])


def _query(sql: str, **tables: dict[str, np.ndarray | pa.Array]) -> dict[str, np.ndarray]:
    """The columns that one query returns over ``tables``, in a database of its own: closing it returns all of its memory."""
    with duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""}) as db:
        for name, table in tables.items():
            db.register("given", pa.table(table))
            db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            db.unregister("given")
        return {name: np.asarray(column) for name, column in db.execute(sql).fetchnumpy().items()}


class Coder:
    """A vocabulary whose ranks run from 0 without gaps, with its merges and the pieces encoded so far.

    Pieces and their tokens are kept in arrays, which take a tenth of the memory of Python objects.
    """

    def __init__(self, vocabulary: bytes):
        pairs = [line.split() for line in vocabulary.splitlines() if line]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = sorted(ranks, key=ranks.get)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.widths = np.array([len(t) for t in tokens])
        self.whole = pa.array(tokens, pa.binary())
        self.merges = _query(MERGES, tokens={"id": np.arange(len(tokens), dtype=np.int32),
                                             "code": pa.array([t.hex().upper() for t in tokens])})
        self._forget()

    def _forget(self) -> None:
        """Remember only the pieces that are tokens by themselves."""
        self.known, self.counts = self.whole, np.ones(len(self.whole), dtype=np.int32)
        self.ids = np.arange(len(self.whole), dtype="<u4")

    def _merged(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each piece, and all ids in order."""
        lengths = pc.binary_length(pieces).to_numpy()
        number = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        token = self.byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), dtype=np.uint8)]
        found = _query(ENCODE, merges=self.merges, symbols={
            "piece": number, "place": np.arange(len(number)), "token": token})
        return np.bincount(found["piece"], minlength=len(pieces)).astype(np.int32), found["token"].astype("<u4")

    def encode(self, pieces: pa.Array, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the distinct ``pieces`` (binary) in the given ``order``, one after the other, and where each ends."""
        if len(self.known) > REMEMBERED:
            self._forget()
        at = pc.index_in(pieces, value_set=self.known)
        new = at.is_null().to_numpy(zero_copy_only=False)
        at = np.where(new, len(self.known) + np.cumsum(new) - 1, at.fill_null(0).to_numpy())
        unknown = pieces.filter(pa.array(new))
        parts = [unknown.slice(k, PIECES_AT_ONCE) for k in range(0, len(unknown), PIECES_AT_ONCE)]
        if parts:
            counts, ids = zip(*map(self._merged, parts))
            self.known = pa.concat_arrays([self.known, unknown])
            self.counts, self.ids = np.concatenate([self.counts, *counts]), np.concatenate([self.ids, *ids])
        return _take(self.ids, self.counts, at[order])


@lru_cache(1)
def _coder(vocabulary: bytes) -> Coder:
    return Coder(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """A rank file: lines of a token in base64 and its rank. By default one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(k, ROWS_AT_ONCE)


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id, tokens`` for every row; a null or empty text has no tokens. Other columns are ignored."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary)
        for batch in _slices(batches):
            lists = batch.column(1)
            flat = lists.flatten().dictionary_encode()
            tokens, ends = coder.encode(flat.dictionary.cast(pa.binary()), flat.indices.to_numpy())
            last = np.cumsum(np.append(0, pc.list_value_length(lists).to_numpy()))
            yield pa.RecordBatch.from_arrays([batch.column(0), _binaries(tokens, 4 * np.append(0, ends)[last])],
                                             names=["doc_id", "tokens"])

    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(PATTERN), F.lit(0))
    return docs.select("doc_id", pieces.alias("pieces")).mapInArrow(
        encode, f"doc_id {dict(docs.dtypes)['doc_id']}, tokens binary")


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id, tokens, decoded``: the UTF-8 bytes that the tokens stand for. Null tokens give no bytes."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary)
        for batch in _slices(batches):
            values = [value or b"" for value in batch.column(1).to_pylist()]
            data, ends = _take(coder.bytes, coder.widths, np.frombuffer(b"".join(values), dtype="<u4"))
            last = np.cumsum([0, *(len(value) // 4 for value in values)])
            yield pa.RecordBatch.from_arrays([*batch.columns, _binaries(data, np.append(0, ends)[last])],
                                             names=["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(
        decode, f"doc_id {dict(encoded.dtypes)['doc_id']}, tokens binary, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    both = decode_documents(encode_documents(read(spark, data_dir, "documents"), vocabulary), vocabulary)
    return both.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                       F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
