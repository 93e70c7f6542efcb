"""Near-duplicate vectors by an inverted multi-index.

Vectors are cut into two halves with a codebook each; a pair of codewords is a
cell of a product grid.  Each vector is filed in one cell and searches the cells
nearest to it, in order of distance, up to a bound fitted to the wanted recall.
Every candidate is then checked by its exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.graph import block_components
from tablewise.operators.components import connected_components
from tablewise.operators.sampling import hashed_sample
from tablewise.session import read_table, saved


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow or underflow on the way."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ codebook.T + (codebook**2).sum(1)


def fit_codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means codewords; one that no point chooses stays where it is."""
    codebook = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, codebook).argmin(1)
        count = np.bincount(nearest, minlength=len(codebook))
        total = np.zeros_like(codebook)
        np.add.at(total, nearest, points)
        codebook = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], codebook)
    return codebook


def nearest_cells(first: np.ndarray, second: np.ndarray, slack: float) -> Iterator[tuple[int, int]]:
    """Cells in order of summed distance, until the sum exceeds the least one by ``slack``.

    The multi-sequence walk: both lists are sorted, and a cell enters the queue only
    when its neighbours before it have left.
    """
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[one].tolist(), second[two].tolist()
    most = a[0] + b[0] + slack
    queue, seen = [(a[0] + b[0], 0, 0)], {(0, 0)}
    while queue:
        total, i, j = heapq.heappop(queue)
        if total > most:
            return
        yield int(one[i]), int(two[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(queue, (a[x] + b[y], x, y))


def fit_slack(sample: np.ndarray, codebooks: list[np.ndarray], cosine: float, recall: float, rng) -> float:
    """How far beyond the nearest cell a search goes, so that it finds ``recall`` of the neighbours.

    Neighbours are drawn at exactly the least cosine, in random directions: the hardest ones.
    """
    noise = rng.normal(size=sample.shape)
    noise = unit(noise - (noise * sample).sum(1)[:, None] * sample)
    other = cosine * sample + np.sqrt(1 - cosine**2) * noise
    half, excess = sample.shape[1] // 2, 0.0
    for part, codebook in zip((slice(None, half), slice(half, None)), codebooks):
        own = squared_distances(sample[:, part], codebook)
        home = squared_distances(other[:, part], codebook).argmin(1)
        excess = excess + own[np.arange(len(own)), home] - own.min(1)
    return float(np.quantile(excess, recall)) + 1e-9


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    recall: float = 0.999,
    sample_rows: int = 20_000,
    cell_rows: int = 50,
) -> DataFrame:
    """Links and groups of near-duplicate vectors: ``(vec_id, n_links, component_id, kept)``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; only vectors of equal label
    with a cosine of at least ``cosine`` are linked.  ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest ``vec_id`` reachable, and
    ``kept`` marks it.  Equal vectors are searched as one.  The codebooks are fitted on
    about ``sample_rows`` different vectors and grow with the table, to about
    ``cell_rows`` vectors a cell; every vector is filed and searched.

    Vectors that are NULL, zero or hold a NULL or non-finite component, and rows without
    a label or ``vec_id``, link with nothing.  Vectors of each length are indexed on their own and link only
    with each other.  An empty table gives an empty result; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    number = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.coalesce(~F.exists("embedding", number), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    rows = rows.withColumn("usable", usable)
    classes = saved(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("n"))
    )
    links = saved(_class_links(classes, cosine, recall, sample_rows, cell_rows))
    groups = connected_components(links.select("a", "b"))
    direct = links.groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("others"))
    found = (
        classes.join(direct, "class_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "label",
            "embedding",
            (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    joined = rows.where("usable").join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _class_links(classes: DataFrame, cosine: float, recall: float, sample_rows: int, cell_rows: int) -> DataFrame:
    """``(a, b, n)``: per searching class ``a`` and cell, a member ``b`` of its group there and the vectors it links."""
    # A single number gets a zero beside it, so that there are two halves.
    padded = F.when(F.size("embedding") == 1, F.concat("embedding", F.transform("embedding", lambda x: x - x))).otherwise(F.col("embedding"))
    links = classes.sparkSession.createDataFrame([], "a long, b long, n long")
    for r in classes.groupBy(F.size("embedding").alias("length")).count().where("count > 1").orderBy("length").collect():
        same = classes.where(F.size("embedding") == r["length"]).withColumn("embedding", padded)
        links = links.unionByName(_links_of_length(same, max(r["length"], 2), r["count"], cosine, recall, sample_rows, cell_rows))
    return links


def _links_of_length(
    classes: DataFrame, length: int, count: int, cosine: float, recall: float, sample_rows: int, cell_rows: int
) -> DataFrame:
    """The links among ``count`` classes whose vectors all have ``length`` components."""
    schema = "a long, b long, n long"
    picked = hashed_sample(classes, sample_rows, count, "class_id").select("embedding").toPandas()["embedding"]
    sample, rng = unit(np.stack(picked.to_numpy()).astype(np.float64)), np.random.default_rng(11)
    labels = classes.select("label").distinct().count()
    size = int(np.clip(np.sqrt(count / (labels * cell_rows)), 2, len(sample) // 20 + 2))
    half = length // 2
    codebooks = [fit_codebook(sample[:, part], size, rng) for part in (slice(None, half), slice(half, None))]
    slack = fit_slack(sample, codebooks, cosine, recall, rng)

    def route(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            points = unit(flat.reshape(batch.num_rows, -1))
            near = [squared_distances(points[:, part], c) for part, c in zip((slice(None, half), slice(half, None)), codebooks)]
            for start in range(0, len(points), 1000):
                at, cell, home = [], [], []
                for i in range(start, min(start + 1000, len(points))):
                    for k, (x, y) in enumerate(nearest_cells(near[0][i], near[1][i], slack)):
                        at.append(i)
                        cell.append(x * size + y)
                        home.append(k == 0)
                rows = batch.take(pa.array(at))
                yield pa.record_batch([*rows.columns, pa.array(cell, pa.int64()), pa.array(home)], names=[*rows.schema.names, "cell", "home"])

    def verify(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["home", "class_id"], ascending=[False, True])
        filed = int(cell["home"].sum())
        if not filed or len(cell) < 2:
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        points = unit(np.stack(cell["embedding"].to_numpy()).astype(np.float64))
        weight, count = cell["n"].to_numpy(np.int64)[:filed], np.zeros(len(cell), np.int64)

        def linked(start: int, stop: int) -> np.ndarray:
            found = np.zeros((stop - start, len(cell)), bool)
            found[:, :filed] = points[start:stop] @ points[:filed].T >= cosine
            own = np.arange(start, min(stop, filed))
            found[own - start, own] = False
            count[start:stop] = found[:, :filed] @ weight
            return found

        label, ids = block_components(len(cell), linked), cell["class_id"].to_numpy(np.int64)
        some = count > 0
        return pd.DataFrame({"a": ids[some], "b": ids[label[some]], "n": count[some]})

    kind = classes.schema["label"].dataType.simpleString()
    element = classes.schema["embedding"].dataType.simpleString()
    routed = classes.select("class_id", "embedding", "n", "label").mapInArrow(
        route, f"class_id long, embedding {element}, n long, label {kind}, cell long, home boolean"
    )
    return routed.groupBy("label", "cell").applyInPandas(verify, schema)


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of every row of ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
