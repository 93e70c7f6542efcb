"""Removing long passages that occur more than once in a corpus.

Each string of ``LENGTH`` bytes is filed under one short gram in it, chosen by the
string's content alone, so equal strings meet under the same gram at the same offset.
Grams that occur once are dropped; where all surroundings of a gram are equal, digests
tell.  What is left differs somewhere around a common gram: those stretches are lined up
at the gram and indexed column by column.  A gram with more different surroundings than one
task should hold has its strings counted one by one instead, over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.column_index import repeated_starts
from tablewise.session import read_table, saved

LENGTH = 400
GRAM = 64
#: Bytes of text looked at together, and stretches indexed together.
SLAB = 1 << 18
BATCH = 20_000
INDEX_BITS = np.uint64(22)
#: Tasks over which the rows of a very common gram are spread.
SALTS = 64
#: Different surroundings of one gram that one task indexes, at about 1 KB each.
INDEXED_KINDS = 100_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on, doubling the length in each step."""
    hashes, length = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while length < GRAM:
        hashes = hashes[:-length] * np.uint64(0xBF58476D1CE4E5B9) + (hashes[length:] ^ (hashes[length:] >> np.uint64(31)))
        length *= 2
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(behind[:last], ahead[width - 1 : width - 1 + last])


def stretches(data: bytes, ends: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share their gram: ``(first start, last start, gram position, gram hash)``.

    ``data`` holds texts one after another, which end at ``ends``; strings do not cross them.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 4
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    ranked = (hashes >> INDEX_BITS << INDEX_BITS) | np.arange(len(hashes), dtype=np.uint64)
    gram = (window_minima(ranked, length - GRAM + 1) & ((np.uint64(1) << INDEX_BITS) - np.uint64(1))).astype(np.int64)
    end_of = np.repeat(ends, np.diff(ends, prepend=0))[: len(gram)]
    starts = np.flatnonzero(np.arange(len(gram)) + length <= end_of)
    if not len(starts):
        return (np.empty(0, np.int64),) * 4
    new = np.flatnonzero((np.diff(gram[starts], prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return first, last, gram[first], hashes[gram[first]].view(np.int64)


def _slabs(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to slabs, long ones cut with an overlap: ``(data, ends, text numbers, offsets in the text)``."""
    parts: list[tuple[int, int, bytes]] = []
    total = 0
    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), SLAB):
            parts.append((number, at, text[at : at + SLAB + LENGTH - 1]))
            total += len(parts[-1][2])
            if total >= SLAB:
                yield _joined(parts)
                parts, total = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    numbers, offsets, data = zip(*parts)
    return b"".join(data), np.cumsum([len(d) for d in data]), np.array(numbers), np.array(offsets)


GRAM_SCHEMA = "gram long, kind long, doc_id long, start long, wide int, lead int"


def gram_stretches(texts: DataFrame) -> DataFrame:
    """All stretches of ``texts(doc_id, content)``: gram, digest of the stretch, place, number of starts - 1, bytes before the gram."""

    def find(batches):
        for batch in batches:
            ids, content = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for data, ends, numbers, offsets in _slabs(content):
                first, last, gram, hashed = stretches(data, ends)
                part = np.searchsorted(ends, first, side="right")
                begin = np.concatenate([[0], ends])[part]
                kind = np.fromiter(
                    (xxhash.xxh3_64_intdigest(data[a : b + LENGTH], g - a) for a, b, g in zip(first.tolist(), last.tolist(), gram.tolist())),
                    np.uint64,
                    len(first),
                ).view(np.int64)
                columns = [hashed, kind, ids[numbers[part]], first - begin + offsets[part], (last - first).astype(np.int32), (gram - first).astype(np.int32)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["gram", "kind", "doc_id", "start", "wide", "lead"])

    return texts.mapInArrow(find, GRAM_SCHEMA)


def _index_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of stretches that come sorted by gram, whole groups at a time."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.Table) -> pa.RecordBatch:
        doc, start, wide, lead, gram = (rows.column(c).to_numpy() for c in ("doc_id", "start", "wide", "lead", "gram"))
        group = np.cumsum(np.diff(gram, prepend=gram[:1]) != 0)
        begin = int(lead.max()) - lead.astype(np.int64)
        found = repeated_starts(group, begin, wide.astype(np.int64), rows.column("content").to_pylist(), LENGTH)
        edge = np.diff(np.pad(found.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (text, first), (_, last) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        origin = start[text] - begin[text]
        return pa.record_batch([doc[text], origin + first, origin + last - 1 + LENGTH], names=["doc_id", "begin", "end"])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= BATCH:
            rows = pa.Table.from_batches(held)
            gram = rows.column("gram").to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield settle(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
    if held:
        yield settle(pa.Table.from_batches(held))


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted stretches of each text with their bytes."""
    schema = pa.schema([("gram", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("wide", pa.int32()), ("lead", pa.int32()), ("content", pa.binary())])
    for batch in batches:
        for row in range(batch.num_rows):
            doc, content, places = (batch.column(c)[row].as_py() for c in range(3))
            rows = [p | {"doc_id": doc, "content": content[p["start"] : p["start"] + p["wide"] + LENGTH]} for p in places]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of each stretch: its gram, its place relative to the gram, a 128-bit digest, and where it starts."""
    names = ["gram", "shift", "high", "low", "doc_id", "begin"]
    for batch in batches:
        for gram, doc, start, wide, lead, content in zip(*(c.to_pylist() for c in batch.columns)):
            at = np.arange(wide + 1)
            digests = b"".join(xxhash.xxh3_128_digest(content[i : i + LENGTH]) for i in range(wide + 1))
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            columns = [np.full(wide + 1, gram), (at - lead).astype(np.int32), high, low, np.full(wide + 1, doc), start + at]
            yield pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)


def sharing_rows(rows: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Those of the ``total`` rows whose ``keys`` another row has too.

    A key with over a thousandth of all rows is sent to them; there are at most a thousand.
    Only the rows of other keys travel.
    """
    counted = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    common = counted.where(F.col("n") > total / 1000).select(*keys, F.lit(True).alias("common"))
    marked = rows.join(F.broadcast(common), keys, "left")
    others = marked.where("common is null").join(counted.where(F.col("n") <= total / 1000), keys, "left_semi")
    return marked.where("common").unionByName(others).drop("common")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans ``(doc_id, begin, end)`` that cover every string of ``LENGTH`` bytes that occurs elsewhere too.

    Spans may overlap.  Counts and digests are combined before each shuffle, so a passage
    that a large part of the corpus shares costs no more than any other.
    """
    found = gram_stretches(texts)
    counted = found.groupBy("gram").agg(F.count("*").alias("n"), F.min("kind").alias("low"), F.max("kind").alias("high")).where("n > 1")
    counted = saved(counted.select("gram", "n", (F.col("low") == F.col("high")).alias("alike")))
    # A gram with over a thousandth of all rows is dealt over SALTS tasks; there are at most a thousand.
    total = counted.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") > total / 1000
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    keys = counted.select("gram", "alike", F.explode(salts).alias("salt"))
    often = F.broadcast(counted.where(hot).select("gram", F.lit(SALTS).alias("tasks")))
    dealt = found.join(often, "gram", "left").withColumn("salt", F.pmod(F.hash("doc_id", "start"), F.coalesce("tasks", F.lit(1))))
    shared = saved(dealt.join(keys, ["gram", "salt"]).drop("salt", "tasks"))
    span = [F.col("doc_id"), F.col("start").alias("begin"), (F.col("start") + F.col("wide") + LENGTH).alias("end")]
    alike = shared.where("alike").select(*span)

    mixed = shared.where("not alike")
    copies = sharing_rows(mixed, ["gram", "kind"], total).select(*span)

    # One stretch of each kind stands for its copies.
    place = F.struct("doc_id", "start", "wide", "lead")
    kinds = saved(mixed.groupBy("gram", "kind").agg(F.min(place).alias("place")).select("gram", "place.*"))
    crowded = saved(kinds.groupBy("gram").count().where(F.col("count") > INDEXED_KINDS).select("gram"))

    def pieces(places: DataFrame) -> DataFrame:
        wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "wide", "lead")).alias("wanted"))
        return texts.join(wanted, "doc_id").mapInArrow(_cut_pieces, "gram long, doc_id long, start long, wide int, lead int, content binary")

    spans = alike.unionByName(copies)
    if not crowded.isEmpty():
        strings = pieces(kinds.join(crowded, "gram", "left_semi"))
        strings = saved(strings.mapInArrow(_single_strings, "gram long, shift int, high long, low long, doc_id long, begin long"))
        repeated = sharing_rows(strings, ["gram", "shift", "high", "low"], strings.count())
        spans = spans.unionByName(repeated.select("doc_id", "begin", (F.col("begin") + LENGTH).alias("end")))
        kinds = kinds.join(crowded, "gram", "left_anti")
    indexed = pieces(kinds).repartition("gram").sortWithinPartitions("gram").mapInArrow(_index_columns, "doc_id long, begin long, end long")
    return spans.unionByName(indexed)


def remove_repeated_passages(docs: DataFrame, keep_content: bool = True) -> DataFrame:
    """Take out every byte that a repeated string of 400 bytes covers, in every copy.

    Texts are compared as UTF-8 bytes.  Returns ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256`` and, if ``keep_content``, the remaining bytes as ``content`` (a cut may
    fall inside a character).  ``n_spans`` counts runs of removed bytes.

    A NULL text counts as empty and, like any text under 400 bytes, loses nothing.  Rows
    that repeat a ``doc_id`` must repeat its text; they are copies of each other.  Rows
    without a ``doc_id`` are told apart by their texts.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("content"))
    texts = texts.withColumn("key", F.coalesce("doc_id", F.xxhash64("content")))
    spans = repeated_spans(texts.select(F.col("key").alias("doc_id"), "content"))
    spans = spans.groupBy(F.col("doc_id").alias("key")).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", content binary" * keep_content

    def remove(batches):
        for batch in batches:
            rows = []
            for doc, content, own in zip(*(c.to_pylist() for c in batch.columns)):
                kept, at, spans = [], 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in own or []):
                    if begin > at or not spans:
                        kept.append(content[at:begin])
                        spans += 1
                    at = max(at, end)
                kept = b"".join([*kept, content[at:]])
                rows.append((doc, len(content), len(content) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept)[: 5 + keep_content])
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "content"][: 5 + keep_content]
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(names), kinds)], names=names)

    return texts.join(spans, "key", "left").select("doc_id", "content", "spans").mapInArrow(remove, schema)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without repeated passages."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), keep_content=False)
