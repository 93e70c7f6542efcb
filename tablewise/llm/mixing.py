"""Interleaving sources to target weights by Pfair scheduling.

Time is cut into slots of one block each.  A source with weight w must have its k-th
block within the window from ``floor((k-1)/w)`` to ``ceil(k/w)``; the released block
with the earliest deadline goes first.  So at every slot each source is less than one
block away from its share.
"""

from __future__ import annotations

import heapq
import json
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.session import read_table

#: Blocks of a source whose slots are kept in one row of the schedule.
CHUNK = 1000


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, tuple[list[int], list[int]]]:
    """Slot and phase of every block of each source, by earliest deadline among released blocks.

    Releases and deadlines follow from a block's number and the exact weight.  When a source
    runs out, a new phase starts with the others.  Sources of weight 0 come last, evenly.
    """
    left = {s: n for s, n in blocks.items() if n}
    placed: dict[str, tuple[list[int], list[int]]] = {s: ([], []) for s in left}
    start = phase = 0
    while left:
        phase += 1
        exact = {s: Fraction(weights[s]) for s in left if weights[s] > 0} or dict.fromkeys(left, Fraction(1))
        total = sum(exact.values())
        every = {s: (total / w).as_integer_ratio() for s, w in exact.items()}
        ready = [(-(-a // b), s, 1) for s, (a, b) in every.items()]
        heapq.heapify(ready)
        waiting: list[tuple[int, int, str, int]] = []
        slot, s = 0, None
        while s is None or left[s]:
            while waiting and waiting[0][0] <= slot:
                heapq.heappush(ready, heapq.heappop(waiting)[1:])
            _, s, k = heapq.heappop(ready)
            placed[s][0].append(start + slot)
            placed[s][1].append(phase)
            left[s] -= 1
            slot += 1
            a, b = every[s]
            heapq.heappush(waiting, (k * a // b, -(-(k + 1) * a // b), s, k + 1))
        start += slot
        del left[s]
    return placed


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    temperature: float = 0.7,
    block_rows: int = 16,
    bucket_rows: int = 2_000,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``mix_phase`` and ``mix_position``: reading by position mixes the sources to their weights.

    ``weights`` gives the target share of each ``source``; one that is not named weighs
    nothing until the named ones are used up.  Without weights, a source weighs its number
    of rows to the power ``temperature``, which lifts small sources.  Every row has one
    position: when a source runs out, the others go on by their weights in a new phase.
    Within a source the order is random but repeatable.

    Rows without a source form a source of their own; repeated rows are kept; an empty
    table gives an empty result.  Columns of these two names are replaced, others stay.
    A source's rows are numbered in hash buckets of about ``bucket_rows``, so that one
    that holds most of the table is spread over many tasks.
    """
    docs = docs.drop("mix_phase", "mix_position")
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("none"))
    sizes = {r["name"]: r["n"] for r in docs.groupBy(name.alias("name")).agg(F.count("*").alias("n")).collect()}
    if weights is None:
        weight = {s: n**temperature for s, n in sizes.items()}
    else:
        weight = {s: weights.get(s[1:], 0.0) if s != "none" else 0.0 for s in sizes}
    blocks = {s: -(-n // block_rows) for s, n in sizes.items()}
    chunks = [
        {"name": s, "chunk": at // CHUNK, "slots": slots[at : at + CHUNK], "phases": phases[at : at + CHUNK]}
        for s, (slots, phases) in schedule(blocks, weight).items()
        for at in range(0, len(slots), CHUNK)
    ]
    schema = "array<struct<name:string,chunk:long,slots:array<long>,phases:array<int>>>"
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(chunks)), schema)))
    plan = plan.select(F.struct("*").alias("_plan"))

    buckets = max(1, -(-max(sizes.values(), default=1) // bucket_rows))
    key = F.xxhash64(*(F.col(c) for c in docs.columns if c in ("doc_id", "source")), F.lit(seed))
    # The documents' own columns travel as one, so that no working column can clash with them.
    number = F.col("doc_id") if "doc_id" in docs.columns else F.lit(None)
    rows = docs.select(F.struct("*").alias("row"), name.alias("_name"), key.alias("_order"), number.alias("_id"))
    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    before = (
        rows.groupBy("_name", "_bucket")
        .agg(F.count("*").alias("n"))
        .withColumn("_before", F.sum("n").over(Window.partitionBy("_name").orderBy("_bucket")) - F.col("n"))
        .drop("n")
    )
    place = F.row_number().over(Window.partitionBy("_name", "_bucket").orderBy("_order", "_id"))
    rows = rows.withColumn("_place", place).join(before, ["_name", "_bucket"])
    rows = rows.withColumn("_place", F.col("_place") + F.col("_before") - 1).withColumn("_block", F.expr(f"_place div {block_rows}"))
    # One number per block of rows.
    rows = rows.join(F.broadcast(plan), (F.col("_name") == F.col("_plan.name")) & (F.expr(f"_block div {CHUNK}") == F.col("_plan.chunk")))
    within = (F.col("_block") % CHUNK).cast("int")
    return rows.select(
        "row.*",
        F.get("_plan.phases", within).alias("mix_phase"),
        (F.get("_plan.slots", within) * block_rows + F.col("_place") % block_rows).alias("mix_position"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every row of ``documents`` in a mix that lifts small sources."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
