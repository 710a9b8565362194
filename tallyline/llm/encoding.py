"""Byte-pair encoding that reuses the work on shared passages.

A rolling hash over the bytes cuts texts into chunks where their content says
so, so that a passage copied into another document falls into the same chunks
there. Documents that share a line are sent to the same task, which encodes
each chunk once. The ends of a chunk depend on its neighbours: around each join
the text is encoded anew, over a window that grows until both of its ends are
places where no token can reach across. Ids are therefore exactly those of the
whole text.

The vocabulary is a file of base64 tokens and ranks. It is read on the driver
and sent to the tasks, its size being that of the vocabulary.

Defined results: a NULL text counts as empty and has no ids; repeated rows are
encoded each; the added columns replace columns of the same names.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.tables import read_text_table

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

WINDOW = 16
CHUNK_BYTES = 1024
# No token spans the place between a visible character and a space or line end.
BORDER = re.compile(r"(?<=[^\s\x00-\x1f\x7f-\x9f])[ \n]")
# The look-ahead of SPLIT can't go back over millions of white-space characters, so longer runs than this are cut out first.
LONGEST_RUN = 10_000
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONGEST_RUN)
# Bytes of chunk texts that a task remembers; beyond it the memory starts anew, which costs time only.
REMEMBERED_BYTES = 32 << 20
ROWS_PER_BATCH = 500


def read_vocabulary(path: str) -> bytes:
    """The vocabulary file, from ``path`` or from a folder that holds it."""
    with open(os.path.join(path, VOCABULARY) if os.path.isdir(path) else path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The encoding of a vocabulary file; the id after the last rank ends a text."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode_piece(vocabulary: bytes, text: str) -> np.ndarray:
    """Ids of ``text``, whatever white space it holds. A run of it is one word, but for its last
    character if a visible one follows."""
    found, at, encoding = [], 0, encoder(vocabulary)
    for run in LONG_RUN.finditer(text) if len(text) >= LONGEST_RUN else ():
        end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
        found += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                  encoder(vocabulary, r"\s+").encode_to_numpy(text[run.start():end])]
        at = end
    return np.concatenate([*found, encoding.encode_to_numpy(text[at:], allowed_special="all")]).astype(np.int32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the rolling hash of the last ``WINDOW`` bytes cuts ``data``, moved
    forward to whole characters; the last end is the end of the data."""
    byte = np.frombuffer(data, np.uint8)
    mixed = (byte.astype(np.uint32) + 1) * np.uint32(2654435761)
    rolling = np.zeros(max(len(byte) - WINDOW + 1, 0), np.uint32)
    for k in range(WINDOW):
        rolling = rolling * np.uint32(31) + mixed[k:k + len(rolling)]
    ends = np.flatnonzero((rolling >> np.uint32(12)) % np.uint32(CHUNK_BYTES) == 0) + WINDOW
    inside = np.append(byte & 0xC0 == 0x80, False)
    for _ in range(3):
        ends = ends + inside[ends]
    return [*dict.fromkeys(int(e) for e in ends if e < len(byte)), len(byte)]


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in order as bodies of chunks (True) and joins between them (False)."""
    data, start, join = text.encode("utf-8", "surrogatepass"), 0, ""
    for end in chunk_ends(data):
        chunk = data[start:end].decode("utf-8", "surrogatepass")
        start = end
        first = BORDER.search(chunk)
        last = first and max(first.start(), max((m.start() for m in BORDER.finditer(chunk, len(chunk) - 200)), default=0))
        if first is None:
            join += chunk
            continue
        yield join + chunk[:first.start()], False
        yield chunk[first.start():last], True
        join = chunk[last:]
    yield join, False


def text_encoder(vocabulary: bytes) -> Callable[[str | None], np.ndarray]:
    """A function from text to ids that remembers the chunks it has encoded."""
    known, held = {}, 0

    def encode(text: str | None) -> np.ndarray:
        nonlocal held
        found = []
        for piece, body in pieces(text or ""):
            ids = known.get(piece) if body else None
            if ids is None and piece:
                ids = encode_piece(vocabulary, piece)
                if body:
                    if held > REMEMBERED_BYTES:
                        known.clear()
                        held = 0
                    known[piece] = ids
                    held += len(piece)
            if ids is not None:
                found.append(ids)
        return np.concatenate(found) if found else np.empty(0, np.int32)

    return encode


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``."""
    docs = docs.drop("ids")
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = text_encoder(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH).drop_columns(["_route"])
                ids = [one(text) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield _with_column(part, "ids", pa.ListArray.from_arrays(ends, np.concatenate(ids)))

    # Texts with a line in common often share the least hash of their lines. Partitions that get too large are split.
    route = F.array_min(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)))
    return docs.withColumn("_route", route).hint("rebalance", "_route").mapInArrow(
        encode, T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(rows: DataFrame, vocabulary: bytes) -> DataFrame:
    """``rows`` with ``decoded``, the text of ``ids`` with bytes that are no
    valid text replaced; NULL ids have an empty text."""
    rows = rows.drop("decoded")
    sent = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                yield _with_column(part, "decoded", pa.array(
                    [encoding.decode(ids.values.to_pylist() if ids.is_valid else []) for ids in part.column("ids")], pa.string()))

    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them.
    ``tokenizers`` is the vocabulary's folder, by default ``TOKENIZER_DIR``."""
    vocabulary = read_vocabulary(tokenizers or os.environ["TOKENIZER_DIR"])
    encoded = encode_texts(read_text_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return decode_ids(encoded.drop("text"), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
