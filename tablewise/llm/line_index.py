"""Dropping lines that many documents share, with an index that documents can join and leave.

The index keeps, per batch of documents, which lines they hold; an exact table of the
lines common to many documents with the number and the last of these; and, in shards, a
cuckoo filter of these lines.  Most lines of a document are not common: the filters settle
them, and only the rest is looked up in the exact table.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.cuckoo import CuckooFilter
from tablewise.session import read_table, run_folder

MIN_CHARS = 20
#: Tasks over which the documents that share one line are spread.
SALTS = 16
#: Common lines for which the first batch opens one shard.
SHARD_LINES = 500_000
KEY = ["high", "low"]


def line_digest(line: bytes) -> bytes | None:
    """128-bit digest of a line without white space at its ends and in lower case (ASCII); None if it is short."""
    key = line.strip().lower()
    if len(key) < MIN_CHARS or (len(key) < 4 * MIN_CHARS and len(key.decode()) < MIN_CHARS):
        return None
    return xxhash.xxh3_128_digest(key)


def _with_key(docs: DataFrame) -> DataFrame:
    """``(doc, doc_id, content)``: rows without an id are told apart by their text and come before all others."""
    text = F.coalesce("text", F.lit(""))
    alone = F.lit(-(2**63)) + F.call_function("shiftrightunsigned", F.xxhash64(text), F.lit(2))
    number = F.col("doc_id").cast("long")
    return docs.select(F.coalesce(number, alone).alias("doc"), number.alias("doc_id"), text.cast("binary").alias("content"))


def line_references(docs: DataFrame) -> DataFrame:
    """``(high, low, doc)``: each different long line of each document, by its digest."""

    def read(batches):
        for batch in batches:
            docs, digests = [], []
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {line_digest(line) for line in content.split(b"\n")} - {None}
                docs.extend([doc] * len(own))
                digests.extend(own)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64())], names=[*KEY, "doc"])

    return _with_key(docs).select("doc", "content").mapInArrow(read, "high long, low long, doc long")


class LineIndex:
    """The lines of a changing set of documents, kept in ``folder`` on shared storage.

    ``insert`` and ``delete`` take documents with their texts; ``drop_repeated_lines``
    applies what the index knows.  A line is common while at least ``min_documents``
    documents in the index hold it.  Every change writes new files and is recorded last,
    so one that was stopped leaves the index as it was and can be repeated.  One writer at
    a time.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = 3):
        self.spark, self.folder, self.min_documents = spark, folder, min_documents
        try:
            log = spark.read.parquet(f"{folder}/changes").orderBy("number").collect()
        except AnalysisException:
            log = []
        self.parts: list[str] = [r["part"] for r in log]
        self.shards: int = log[-1]["shards"] if log else 0

    def insert(self, docs: DataFrame) -> None:
        """Add documents.  A row that repeats another counts as the same document, once more."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take out documents that were inserted, given as the same rows; the index is then as if they had never come."""
        self._change(docs, -1)

    def _read(self, part: str, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{part}/{table}")

    def _change(self, docs: DataFrame, change: int) -> None:
        number = len(self.parts)
        part = f"{number}-{uuid.uuid4().hex[:12]}"
        at = f"{self.folder}/{part}"
        line_references(docs).withColumn("change", F.lit(change)).write.parquet(f"{at}/references")
        references = own = self._read(part, "references")
        if self.parts:
            touched = own.select(*KEY).distinct()
            for earlier in self.parts:
                references = references.unionByName(self._read(earlier, "references"))
            references = references.join(touched, KEY, "left_semi")
            before = self._read(self.parts[-1], "common")
        held = references.groupBy(*KEY, "doc").agg(F.sum("change").alias("times")).where("times > 0")
        counted = held.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc").alias("last"))
        common = counted.where(F.col("documents") >= self.min_documents)
        if self.parts:
            common = common.unionByName(before.join(touched, KEY, "left_anti"))
        common.write.parquet(f"{at}/common")
        common = self._read(part, "common")
        if not self.parts:
            self.shards = max(8, common.count() // SHARD_LINES)
            changes, filters = common.select(*KEY, F.lit(True).alias("new")), None
        else:
            changes = common.join(before, KEY, "left_anti").select(*KEY, F.lit(True).alias("new")).unionByName(
                before.join(common, KEY, "left_anti").select(*KEY, F.lit(False).alias("new"))
            )
            filters = self._read(self.parts[-1], "filters")
        self._update_filters(changes, filters).write.parquet(f"{at}/filters")
        log = self.spark.range(1).select(F.lit(number).alias("number"), F.lit(part).alias("part"), F.lit(self.shards).alias("shards"))
        log.write.mode("append").parquet(f"{self.folder}/changes")
        self.parts.append(part)

    def _shard(self):
        return F.pmod("high", F.lit(self.shards)).cast("int")

    def _update_filters(self, changes: DataFrame, filters: DataFrame | None) -> DataFrame:
        """The filter of every shard with new common lines added and former ones removed."""
        schema = "shard int, buckets int, content binary"
        if filters is None:
            filters = self.spark.createDataFrame([], schema)

        def update(key: tuple, old: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
            low, new = changed["low"].to_numpy(np.int64), changed["new"].to_numpy(bool)
            own = CuckooFilter(int(old["buckets"][0]), old["content"][0]) if len(old) else CuckooFilter.sized_for(len(low))
            own.remove(low[~new])
            own.add(low[new])
            return pd.DataFrame({"shard": [key[0]], "buckets": [own.buckets], "content": [own.to_bytes()]})

        changes = changes.select(self._shard().alias("shard"), "low", "new")
        return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, schema)

    def common_lines(self, docs: DataFrame) -> DataFrame:
        """``(doc, high, low, last)``: the lines of ``docs`` that are common, and the last document that holds each."""
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
        filters = self._read(self.parts[-1], "filters").select("shard", salts, "buckets", "content")
        spread = F.pmod(F.hash("doc"), F.lit(SALTS)).alias("salt")
        lines = line_references(docs).select("*", self._shard().alias("shard"), spread)
        # A shard's filter comes first, then the lines to look up in it.
        dealt = lines.unionByName(filters, allowMissingColumns=True).repartition("shard", "salt")
        dealt = dealt.sortWithinPartitions("shard", "salt", F.col("content").isNull())

        def look_up(batches):
            own, where = None, None
            for batch in batches:
                shard = batch.column("shard").to_numpy() * SALTS + batch.column("salt").to_numpy()
                heads = np.flatnonzero(batch.column("content").is_valid().to_numpy(zero_copy_only=False))
                edges = np.flatnonzero(np.diff(shard, prepend=shard[:1] - 1)).tolist() + [batch.num_rows] if batch.num_rows else []
                for begin, end in zip(edges, edges[1:]):
                    if begin in heads:
                        own = CuckooFilter(batch.column("buckets")[begin].as_py(), batch.column("content")[begin].as_py())
                        where, begin = shard[begin], begin + 1
                    if begin < end and shard[begin] == where:
                        rows = batch.slice(begin, end - begin).select(["doc", *KEY, "salt"])
                        yield rows.filter(pa.array(own.contains(rows.column("low").to_numpy())))

        maybe = dealt.mapInArrow(look_up, "doc long, high long, low long, salt int")
        common = self._read(self.parts[-1], "common").select(*KEY, "last", salts)
        return maybe.join(common, [*KEY, "salt"]).select("doc", *KEY, "last")

    def drop_repeated_lines(self, docs: DataFrame, keep_text: bool = True) -> DataFrame:
        """``docs`` without common lines, but for the last document in the index that holds one: it keeps it.

        Lines end at a line feed and compare without ASCII white space at their ends and
        without ASCII case; those under 20 characters always stay.  Returns ``doc_id, n_lines,
        n_dropped, kept_sha256`` and, if ``keep_text``, the other lines as ``text``.

        A NULL or empty text is one empty line.  Rows without a ``doc_id`` are documents of
        their own, before all others, told apart by their texts.  Repeated rows are each
        returned.  An empty table gives an empty result; other columns are ignored.
        """
        dropped = self.common_lines(docs).where("doc <> last").groupBy("doc").agg(F.collect_set(F.struct(*KEY)).alias("dropped"))
        names = ["doc_id", "n_lines", "n_dropped", "kept_sha256", "text"][: 4 + keep_text]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]

        def drop(batches):
            for batch in batches:
                rows = []
                for doc, content, dropped in zip(*(c.to_pylist() for c in batch.columns)):
                    lines = kept = content.split(b"\n")
                    if dropped:
                        gone = {np.array([d["high"], d["low"]]).tobytes() for d in dropped}
                        kept = [line for line in lines if line_digest(line) not in gone]
                        content = b"\n".join(kept)
                    rows.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256(content).hexdigest(), content)[: len(names)])
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(names), kinds)], names=names)

        schema = "doc_id long, n_lines long, n_dropped long, kept_sha256 string" + ", text string" * keep_text
        return _with_key(docs).join(dropped, "doc", "left").select("doc_id", "content", "dropped").mapInArrow(drop, schema)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` without the lines that three or more documents share."""
    docs = read_table(spark, data_dir, "documents")
    index = LineIndex(spark, run_folder(spark, "line_index"))
    index.insert(docs)
    return index.drop_repeated_lines(docs, keep_text=False)
