"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.chunks import settled_pieces
from tablewise.session import read_table

#: How a text is split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
#: Rows whose ids are held at a time.
BATCH_ROWS = 500


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranks, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def word_starts(chunk: str) -> list[int]:
    """Where the split pattern's matches start, but for the last two, which later text may change.

    Starts behind white space are left out: a run of white space splits differently at a text's end.
    """
    starts = [m.start() for m in regex.finditer(SPLIT_PATTERN, chunk)][:-2]
    return [s for s in starts if not chunk[s - 1 : s].isspace()]


def encode_pieces(
    encoding: tiktoken.Encoding, text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> Iterator[list[int]]:
    """Ids of ``text``, piece by piece; joined, they are those of encoding it whole."""
    for begin, end in settled_pieces(text, word_starts, size, overlap):
        yield encoding.encode_ordinary(text[begin:end])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, ids)``: the BPE ids of every text; a NULL or empty text has none."""

    def encode(batches):
        encoding = load_encoding(ranks_path)
        for batch in batches:
            ids = [[i for piece in encode_pieces(encoding, t or "") for i in piece] for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, content)``: the bytes that the ids stand for, the inverse of :func:`encode_documents`."""

    def decode(batches):
        encoding = load_encoding(ranks_path)
        for batch in batches:
            content = [encoding.decode_bytes(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(content, pa.binary())], names=["doc_id", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, content binary")


def round_trip_digests(docs: DataFrame, ranks_path: str, keep_ids: bool = False) -> DataFrame:
    """Encode, decode and digest every text: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    Ids are digested as little-endian unsigned 32-bit numbers, and returned as ``ids`` if
    ``keep_ids``; without them, a text of any length needs little memory.  A NULL text
    counts as empty; repeated rows are each returned; other columns are ignored.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][: 4 + keep_ids]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]

    def digest(batches):
        encoding = load_encoding(ranks_path)
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            rows = []
            for text in batch.column(1).to_pylist():
                count, kept, ids_sum, text_sum = 0, [], hashlib.sha256(), hashlib.sha256()
                for ids in encode_pieces(encoding, text or ""):
                    count += len(ids)
                    ids_sum.update(np.array(ids, "<u4").tobytes())
                    text_sum.update(encoding.decode_bytes(ids))
                    if keep_ids:
                        kept.extend(ids)
                rows.append((count, ids_sum.hexdigest(), text_sum.hexdigest(), kept)[: 3 + keep_ids])
            found = zip(*rows) if rows else [()] * (3 + keep_ids)
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(found, kinds))], names=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every row of ``documents``."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), default_ranks())
