"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.vantage import near_links
from tablewise.operators.components import connected_components
from tablewise.session import read_table, saved

#: Words hashed at a time, so that a very long text needs no more memory than a short one.
BLOCK_WORDS = 100_000


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash: a bit is set if more than half of the shingles' hashes set it.

    ASCII letters are lower-cased and words end at ASCII white space.  A text with
    fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    ones, n = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, n, BLOCK_WORDS):
        block = words[start : start + BLOCK_WORDS + shingle - 1]
        if len(block) < shingle:
            grams = [b" ".join(block)]
        else:
            grams = map(b" ".join, zip(*(block[k:] for k in range(shingle))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every document; a NULL text counts as empty."""

    def compute(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.int64, len(texts))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found)], names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group of near-duplicates of every document: ``(doc_id, text_hash, fingerprint, component_id, kept)``.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, NULL if no
    document of the group has an id.  ``kept`` marks the group's first document by
    ``doc_id``, NULLs last, then ``text_hash``.  Equal fingerprints are collapsed first,
    so a group of any number of copies costs one row.  Texts that are NULL, empty or blank have fingerprint 0 and are linked like
    any other; repeated rows stay as they are; an empty table gives an empty result.
    Other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(place).alias("first")))
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    member = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = member.groupBy("component").agg(F.min("first").alias("lowest"))
    member = member.join(lowest, "component").select("fingerprint", "lowest")
    return prints.join(member, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("lowest.doc_id").alias("component_id"), F.col("lowest").eqNullSafe(place).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one marked ``kept``.  All columns stay."""
    first = near_duplicate_groups(docs, shingle, distance).where("kept")
    # Only a row without an id takes the stand-in; its text still tells it apart.
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id")]
    first = first.select(*key, F.col("text_hash").alias("_hash")).distinct()
    rows = docs.select(F.struct("*").alias("row"), *key, F.xxhash64("text").alias("_hash"))
    return rows.join(first, ["_id", "_hash"]).dropDuplicates(["_id", "_hash"]).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``, with its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
