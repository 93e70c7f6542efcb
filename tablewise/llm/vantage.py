"""Exact near pairs of 64-bit fingerprints by vantage-point trees.

A fingerprint is cut into two halves.  If two fingerprints differ in at most
``distance`` bits, one of the halves differs in at most half of that, so two
trees, one over each half, with that smaller search radius find every pair.
Each tree splits by Hamming distance to vantage points.  A fingerprint has one
home leaf and also visits each leaf whose boundary lies within the radius, so no
pair is lost between shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.graph import block_components
from tablewise.operators.sampling import hashed_sample

HALVES = (0, 32)
LOW_HALF = np.uint64(0xFFFFFFFF)


def plant(sample: np.ndarray, leaf: float, seed: int = 7) -> list[tuple]:
    """A tree as a list of nodes ``(vantage point, radius, near child, far child)``; leaves are -1.

    Nodes are split while they hold more than ``leaf`` sampled values and a
    distance exists that separates them.
    """
    rng = np.random.default_rng(seed)
    nodes: list[tuple] = []

    def grow(values: np.ndarray) -> int:
        if len(values) <= max(leaf, 1):
            return -1
        point = values[rng.integers(len(values))]
        far = np.bitwise_count(values ^ point)
        radius = int(np.median(far))
        if radius >= far.max():
            radius = int(far.max()) - 1
        if radius < 0:
            return -1
        at = len(nodes)
        nodes.append(())
        nodes[at] = (point, radius, grow(values[far <= radius]), grow(values[far > radius]))
        return at

    grow(sample)
    return nodes


def leaves_of(nodes: list[tuple], values: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaves that values live in or visit: ``(leaf number, positions, home flags)``."""
    stack = [(0 if nodes else -1, 0, np.arange(len(values)), np.ones(len(values), bool))]
    while stack:
        node, leaf, at, home = stack.pop()
        if not len(at):
            continue
        if node < 0:
            yield leaf, at, home
            continue
        point, radius, near, far = nodes[node]
        d = np.bitwise_count(values[at] ^ point).astype(np.int16)
        for child, side, inside, reached in (
            (near, 1, d <= radius, d <= radius + reach),
            (far, 2, d > radius, d > radius - reach),
        ):
            stack.append((child, 2 * node + side, at[reached], (home & inside)[reached]))


def near_links(prints: DataFrame, distance: int = 3, sample_rows: int = 20_000, leaf_rows: int = 2_000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` differing bits.

    ``prints`` holds distinct values in the column ``fingerprint`` (long).  Every
    link joins two values of one component and all components are complete, but a
    dense cluster gives one link per value, not all of its pairs.  Trees are planted
    from about ``sample_rows`` values; all values are searched.
    """
    total = prints.count()
    picked = hashed_sample(prints, sample_rows, total, "fingerprint").select("fingerprint").toPandas()["fingerprint"]
    sample = picked.to_numpy(np.int64).view(np.uint64)
    leaf = leaf_rows * len(sample) / max(total, 1)
    trees = [plant((sample >> np.uint64(shift)) & LOW_HALF, leaf) for shift in HALVES]
    reach = distance // len(HALVES)

    def route(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for tree, shift in enumerate(HALVES):
                half = (values >> np.uint64(shift)) & LOW_HALF
                for number, at, home in leaves_of(trees[tree], half, reach):
                    shard = np.full(len(at), 2 * number + tree, np.int64)
                    yield pa.record_batch([shard, values[at].view(np.int64), home], names=["shard", "fingerprint", "home"])

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("fingerprint")
        values = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        if len(values) < 2 or not shard["home"].any():
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        # Within a shard, the distance to a pivot prunes by the triangle inequality.
        far = np.bitwise_count(values ^ values[0]).astype(np.int16)
        order = np.argsort(far, kind="stable")
        values, far = values[order], far[order]

        def linked(start: int, stop: int) -> np.ndarray:
            low, high = np.searchsorted(far, [far[start] - distance, far[stop - 1] + distance + 1])
            found = np.zeros((stop - start, len(values)), bool)
            found[:, low:high] = np.bitwise_count(values[start:stop, None] ^ values[None, low:high]) <= distance
            return found

        label = block_components(len(values), linked)
        moved = label != np.arange(len(values))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[moved], "b": signed[label[moved]]})

    shards = prints.select("fingerprint").mapInArrow(route, "shard long, fingerprint long, home boolean")
    return shards.groupBy("shard").applyInPandas(link, "a long, b long")
