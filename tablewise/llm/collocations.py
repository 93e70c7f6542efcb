"""Phrases whose words occur together far more often than apart.

Frequent words are numbered by rank, the commonest first.  A pair of numbers is a cell of
a large table, which is cut into tiles: crowded tiles are counted as dense arrays, thin
ones as sorted lists of cells.  Frequent pairs are ranked in turn, and each phrase of one
more word is a pair of a ranked phrase and a ranked word.  Words and phrases beyond the
ranked ones are counted by their text, so nothing is lost where a ranking is full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.session import read_table, saved

#: Between phrases; no UTF-8 text holds this byte.
BREAK = b"\xff"
#: Upper case becomes lower case, and punctuation and line ends become breaks.
FOLD = bytes(0xFF if chr(c) in ".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Ranks on each side of a tile.
TILE = 1024
#: Words, or different words, that a task holds at a time in each language.
SLAB_WORDS = 1_000_000
#: Numbers of words and phrases that have no rank: never frequent, not known to be, a break.
RARE, UNKNOWN, GAP = -1, -2, -3


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words in order, with a ``BREAK`` at every end of a piece."""
    return text.translate(FOLD).replace(BREAK, b" \xff ").split()


@dataclass
class Ranking:
    """Ranks of the commonest words per language, and of the commonest phrases of 2, 3, ... words.

    A phrase is known by the rank of all its words but the last and that of the last word.
    ``missing`` holds, per number of words, what a phrase outside the ranking is: RARE if
    all frequent ones are ranked, else UNKNOWN.
    """

    words: dict[str, dict[bytes, int]]
    missing: list[int]
    phrases: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def number_words(self, lang: str, words: list[bytes]) -> np.ndarray:
        ranks, missing = self.words.get(lang, {BREAK: GAP}), self.missing[0]
        return np.fromiter((ranks.get(w, missing) for w in words), np.int64, len(words))

    def number_phrases(self, words: np.ndarray) -> np.ndarray:
        """For each position, the rank of the longest ranked kind of phrase that starts there."""
        own = words
        for count, (cells, ranks) in enumerate(self.phrases, 1):
            last = np.append(words[count:], np.full(count, GAP))[: len(words)]
            place = np.minimum(np.searchsorted(cells, own << 32 | last), len(cells) - 1)
            both = (own >= 0) & (last >= 0)
            ranked = both & (cells[place] == own << 32 | last) if len(cells) else np.zeros(len(own), bool)
            # A phrase is rare if a part is; a part of unknown frequency leaves it open.
            other = np.where((own == GAP) | (last == GAP), GAP, np.where((own == RARE) | (last == RARE), RARE, self.missing[count]))
            own = np.where(ranked, ranks[place] if len(cells) else RARE, other)
        return own


def count_cells(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(cells, counts)`` of the pairs of ranks, tile by tile; a cell is ``first << 32 | second``."""
    tile = first // TILE << 32 | second // TILE
    order = np.argsort(tile, kind="stable")
    first, second, tile = first[order], second[order], tile[order]
    begin = np.flatnonzero(np.diff(tile, prepend=-1))
    thin = np.zeros(len(first), bool)
    for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(first)]):
        if b - a < TILE * TILE // 16:
            thin[a:b] = True
            continue
        counts = np.bincount(first[a:b] % TILE * TILE + second[a:b] % TILE)
        cells = np.flatnonzero(counts)
        corner = tile[a] * TILE
        yield corner + (cells // TILE << 32 | cells % TILE), counts[cells]
    if thin.any():
        yield np.unique(first[thin] << 32 | second[thin], return_counts=True)


def count_words(docs: DataFrame) -> DataFrame:
    """``(lang, phrase, n)``: how often each word occurs in each language."""

    def rows(lang: str, counts: Counter) -> pa.RecordBatch:
        counts.pop(BREAK, None)
        columns = [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
        return pa.record_batch(columns, names=["lang", "phrase", "n"])

    def count(batches):
        held: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = held.setdefault(lang, Counter())
                counts.update(split_words(text.as_py() or b""))
                if len(counts) >= SLAB_WORDS:
                    yield rows(lang, held.pop(lang))
        for lang, counts in held.items():
            yield rows(lang, counts)

    return docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_longer(docs: DataFrame, ranking: Ranking, length: int) -> DataFrame:
    """``(lang, cell, phrase, n)`` of the phrases of ``length`` words whose parts may all be frequent.

    ``cell`` tells a phrase with ranked parts, ``phrase`` is the text of any other.
    """
    names, kinds = ["lang", "cell", "phrase", "n"], [pa.string(), pa.int64(), pa.string(), pa.int64()]
    by_text = UNKNOWN in ranking.missing

    def tally(lang: str, numbers: np.ndarray, words: list[bytes]) -> Iterator[pa.RecordBatch]:
        places = max(len(numbers) - length + 1, 0)
        start = ranking.number_phrases(numbers)
        first, second, last = start[:places], start[1 : places + 1], numbers[length - 1 :]
        parts = np.array([first, second, last])
        possible = ((parts != RARE) & (parts != GAP)).all(axis=0)
        ranked = possible & (first >= 0) & (last >= 0)
        for cells, counts in count_cells(first[ranked], last[ranked]):
            yield pa.record_batch([pa.array([lang] * len(cells), kinds[0]), pa.array(cells), pa.nulls(len(cells), kinds[2]), pa.array(counts)], names=names)
        others = Counter(b" ".join(words[i : i + length]) for i in np.flatnonzero(possible & ~ranked).tolist())
        if others:
            columns = [[lang] * len(others), [None] * len(others), list(others), list(others.values())]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def count(batches):
        held: dict[str, tuple[list[np.ndarray], list[bytes]]] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers, words = held.setdefault(lang, ([], []))
                own = [*split_words(text.as_py() or b""), BREAK]
                numbers.append(ranking.number_words(lang, own))
                if by_text:
                    words.extend(own)
                if len(numbers) % 64 == 0 and sum(map(len, numbers)) >= SLAB_WORDS:
                    del held[lang]
                    yield from tally(lang, np.concatenate(numbers), words)
        for lang, (numbers, words) in held.items():
            yield from tally(lang, np.concatenate(numbers), words)

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, cell long, phrase string, n long")
    return counted.groupBy("lang", "cell", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, ranked: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur ``min_count`` times in their language: ``(lang, phrase, words, n)``, and ``(lang, total)`` words.

    ``ranked`` bounds how many words, and how many phrases of each length, are ranked and
    sent to every task.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = saved(count_words(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= min_count)
    found = frequent.withColumn("words", F.lit(1))
    # Saved first, so that the commonest words are found on the executors.
    top = saved(frequent.orderBy(F.desc("n"), "lang", "phrase").limit(ranked + 1)).orderBy(F.desc("n"), "lang", "phrase").toArrow().to_pydict()
    known: dict[str, dict[bytes, int]] = {}
    texts = list(zip(top["lang"], top["phrase"]))[:ranked]
    for rank, (lang, word) in enumerate(texts):
        known.setdefault(lang, {BREAK: GAP})[word.encode()] = rank
    ranking = Ranking(known, [UNKNOWN if len(top["lang"]) > ranked else RARE])
    single = docs.sparkSession.createDataFrame(pa.table({"rank": pa.array(range(len(texts)), pa.int64()), "text": pa.array([w for _, w in texts], pa.string())}))
    start = single
    for length in range(2, max_words + 1):
        longer = count_longer(docs, ranking, length).where(F.col("n") >= min_count)
        named = longer.join(single.select(F.col("rank").alias("last"), F.col("text").alias("end")), F.col("cell").bitwiseAND(0xFFFFFFFF) == F.col("last"), "left")
        named = named.join(start.select(F.col("rank").alias("first"), F.col("text").alias("begin")), F.shiftright("cell", 32) == F.col("first"), "left")
        named = saved(named.select("lang", "cell", F.coalesce("phrase", F.concat_ws(" ", "begin", "end")).alias("phrase"), "n"))
        found = found.unionByName(named.select("lang", "phrase", "n", F.lit(length).alias("words")))
        number = named.count()
        if length == max_words or not number:
            break
        top = saved(named.where("cell is not null").orderBy(F.desc("n"), "cell").limit(ranked)).orderBy(F.desc("n"), "cell").select("cell", "phrase").toArrow()
        cells = top.column("cell").to_numpy()
        order = np.argsort(cells)
        ranking.phrases.append((cells[order], order))
        ranking.missing.append(RARE if number == len(cells) else UNKNOWN)
        start = docs.sparkSession.createDataFrame(pa.table({"rank": pa.array(range(len(cells)), pa.int64()), "text": top.column("phrase")}))
    return found, totals


def find_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, best: int = 2000, ranked: int = 1 << 20) -> DataFrame:
    """The ``best`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often a phrase of 2 to ``max_words`` words occurs, ``n`` the number of words
    of its language.  Cut in two, its parts occur ``l`` and ``r`` times, and ``score`` is
    ``floor(1000 * a * n / (l * r))``: how much more often they meet than by chance.  The cut
    with the lowest score counts, the first one on ties.  A phrase that only occurs inside a
    longer one is left out.

    Phrases do not go beyond punctuation or a line end; words end at blanks and tabs and
    compare without ASCII case.  Rows without a ``lang`` count as ``und``; NULL and empty texts have no
    words; a repeated row counts again.  An empty table gives an empty result; other columns are ignored.
    """
    found, totals = frequent_phrases(docs, min_count, max_words, ranked)
    longer = found.where("words > 1")
    # An equally frequent phrase with one word more is enough: it lies between this one and any longer one.
    inside = found.where("words > 2").select(
        "lang", F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"), "n"
    )
    covered = inside.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    longer = longer.join(covered, ["lang", "phrase"], "left").where("within is null or within < n").drop("within")
    cuts = longer.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("cut")).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")}
    )
    part = lambda side, count: found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    cuts = cuts.withColumn("product", wide("n") * wide("total") * 1000).withColumn("chance", wide("l") * wide("r"))
    cuts = cuts.withColumn("score", F.expr("product div chance"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"))).alias("low"))
    scored = scored.select("lang", "phrase", "low.*").drop("cut")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranks = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranks.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of ``documents``."""
    return find_collocations(read_table(spark, data_dir, "documents"))
