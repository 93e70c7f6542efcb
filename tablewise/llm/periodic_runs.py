"""Finding stretches of text that repeat themselves with a period, and keeping one period of each.

A dictionary of basic factors names every stretch of 1, 2, 4, ... words, so that equal
stretches have equal names.  Where a stretch occurs again within twice its length, the
distance may be a period.  Occurrences that follow closely upon each other do so in equal
steps, so they are handled as arithmetic progressions, not pair by pair.  Each proposed
period is then extended to both sides as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words looked at together; longer texts are taken alone.
SLAB_WORDS = 400_000


def name_factors(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For lengths 1, 2, 4, ...: ``(length, names, places)`` while any stretch of that length repeats.

    ``names`` has a number for each start, equal for equal stretches and -1 for those that
    occur once; ``places`` lists the others' starts, sorted by name and position.
    """
    length, at, key = 1, np.arange(len(words)), words.astype(np.int64)
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        new = np.diff(key, prepend=-1) != 0
        repeated = ~new | np.append(~new[1:], False)
        at, number = at[repeated], np.cumsum(new)[repeated]
        if not len(at):
            return
        names = np.full(len(words), -1, np.int32)
        names[at] = number
        yield length, names, at
        at = np.flatnonzero(names[: max(len(words) - length, 0)] >= 0)
        at = at[names[at + length] >= 0]
        key = names[at].astype(np.int64) << 32 | names[at + length]
        length *= 2


def propose_periods(length: int, names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(start, period)`` for periods from ``length`` to twice that, from the stretches at ``at``.

    Occurrences at most half a length apart lie in equal steps, the least period of their
    stretch; they form one progression.  Within twice the length, at most three more follow.
    """
    new = (np.diff(names[at], prepend=-1) != 0) | (2 * np.diff(at, prepend=-1) > length)
    begin = np.flatnonzero(new)
    size = np.diff(begin, append=len(at))
    first, last, name = at[begin], at[begin + size - 1], names[at[begin]]
    step = np.where(size > 1, at[np.minimum(begin + 1, len(at) - 1)] - first, 0)
    starts, periods = [], []
    for later in (1, 2, 3):
        one, two = np.arange(len(begin) - later), np.arange(later, len(begin))
        least = first[two] - last[one]
        near = (name[one] == name[two]) & (least < 2 * length) & (last[two] - first[one] >= length)
        one, two, least = one[near], two[near], least[near]
        by = np.maximum(np.maximum(step[one], step[two]), 1)
        # The distances between two progressions are one again: least, least + by, ...
        low = np.maximum(0, -(-(length - least) // by))
        high = np.minimum(size[one] + size[two] - 2, (2 * length - 1 - least) // by)
        count = np.maximum(high - low + 1, 0)
        pair = np.repeat(np.arange(len(one)), count)
        k = low[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        starts.append(last[one][pair] - np.minimum(k, size[one][pair] - 1) * by[pair])
        periods.append(least[pair] + k * by[pair])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, min_length: int = 12) -> np.ndarray:
    """All runs ``(start, length, period)`` of a row of word numbers, by start, then period.

    A run is a longest stretch with a least period q, at least ``min_length`` and 2q words long.
    """
    levels, starts, periods = [], [], []
    for length, names, at in name_factors(words):
        levels.append((length, names))
        for found, own in zip((starts, periods), propose_periods(length, names, at)):
            found.append(own)
    if not levels:
        return np.empty((0, 3), np.int64)
    start, period = np.concatenate(starts), np.concatenate(periods)
    # No stretch twice as long as those of the last level repeats, so one step a level is enough.
    ahead, back = np.zeros_like(start), np.zeros_like(start)
    for length, names in reversed(levels):
        one = start + ahead
        name = names[np.minimum(one, len(words) - 1)]
        ahead += length * ((one + period < len(words)) & (name >= 0) & (name == names[np.minimum(one + period, len(words) - 1)]))
        one = start - back - length
        name = names[np.maximum(one, 0)]
        back += length * ((one >= 0) & (name >= 0) & (name == names[np.maximum(one, 0) + period]))
    start, size = start - back, period + back + ahead
    found = np.column_stack([start, size, period])[size >= np.maximum(min_length, 2 * period)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # The same stretch under several periods: the least one is first.
    found = found[(np.diff(found[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _slabs(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    held, total = [], 0
    for text in texts:
        held.append((text or b"").split())
        total += len(held[-1])
        if total >= SLAB_WORDS:
            yield held
            held, total = [], 0
    if held:
        yield held


def runs_of_texts(split: list[list[bytes]], min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of several texts at once: ``(text number, runs, word mask)``; the mask leaves out all but a run's first period."""
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    number = {word: k for k, word in enumerate(dict.fromkeys(word for words in split for word in words))}
    words = np.fromiter((number[word] for words in split for word in words), np.int64, int(sizes.sum()))
    # A word has another number in each text, so nothing repeats across texts.
    runs = find_runs(words + len(number) * np.repeat(np.arange(len(split)), sizes), min_length)
    ends = np.cumsum(sizes)
    edge = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1) - np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words) + 1)
    text = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, 0] -= (ends - sizes)[text]
    return text, runs, np.cumsum(edge)[: len(words)] == 0


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``(doc_id, runs, text)``: the periodic runs of every text, and the text with one period of each.

    Words end at ASCII white space and compare exactly.  ``runs`` lists ``start`` (word number
    from 0), ``length`` and ``period`` by start, then period; a run has at least ``min_length``
    words and two periods.  ``text`` holds the words that no run contains beyond its first
    period, one space between them.

    NULL, empty and blank texts have no runs and become empty.  Repeated rows are each
    returned; an empty table gives an empty result; other columns are ignored.  A text is
    searched as a whole, which takes about 100 bytes of memory a word.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches):
        for batch in batches:
            at = 0
            for split in _slabs(batch.column(1).to_pylist()):
                text, runs, kept = runs_of_texts(split, min_length)
                offsets = np.searchsorted(text, np.arange(len(split) + 1)).astype(np.int32)
                columns = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], fields=list(run))
                affected, begin, texts = set(text.tolist()), 0, []
                for k, words in enumerate(split):
                    if k in affected:
                        texts.append(b" ".join([w for w, stays in zip(words, kept[begin : begin + len(words)].tolist()) if stays]))
                    else:
                        texts.append(b" ".join(words))
                    begin += len(words)
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(split)), pa.ListArray.from_arrays(pa.array(offsets), columns), pa.array(texts, pa.string())],
                    names=["doc_id", "runs", "text"],
                )
                at += len(split)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the longest one (then the first, then the shortest period), and digests of all runs and of the text."""
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
