"""Exact token counts of whole texts under a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.chunks import settled_pieces
from tablewise.session import read_table

#: White space at which every supported tokenizer ends a token and begins anew.
BREAK = re.compile(r"[ \t\r\n]+")
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
#: Words whose counts a process keeps; the cache starts anew when it is full.
KEPT_WORDS = 1_000_000


class TokenCounter:
    """Counts tokens; for tokenizers that drop white space and never join tokens across it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.counts: dict[str, int] = {}

    def count_short(self, texts: list[str]) -> list[int]:
        """Counts as sums over words, each distinct word being encoded once."""
        split = [BREAK.split(t) for t in texts]
        if len(self.counts) > KEPT_WORDS:
            self.counts = {}
        new = list({w for words in split for w in words}.difference(self.counts))
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.counts[word] = len(found.ids)
        return [sum(map(self.counts.__getitem__, words)) for words in split]

    def token_starts(self, chunk: str) -> list[int]:
        """Starts of the tokens that follow white space: nothing before or after can change them."""
        offsets = self.tokenizer.encode(chunk, add_special_tokens=False).offsets
        return sorted({a for a, _ in offsets if a and chunk[a - 1] in " \t\r\n"})

    def count_long(self, text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        """Count over overlapping chunks, joined where two encodings start the same token."""
        pieces = settled_pieces(text, self.token_starts, size, overlap, anchored=False)
        return sum(self.count_short([text[a:b]])[0] for a, b in pieces)


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, loaded once per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every text, read to its end.

    No begin, end or other special token is added.  A NULL text counts as empty;
    repeated rows are each returned; other columns are ignored.
    """

    def count(batches):
        counter = load_counter(tokenizer_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                short = iter(counter.count_short([t for t in texts if len(t) <= CHUNK_CHARS]))
                tokens = [next(short) if len(t) <= CHUNK_CHARS else counter.count_long(t) for t in texts]
                yield pa.record_batch([part.column(0), part.column(2), pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every row of ``documents``, and whether it exceeds a context of 2,048 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())
