import pytest

#: Columns whose names operators also use, to show that they do not clash.
CLASHING = ["name", "first", "start", "phase", "n", "fingerprint", "component_id", "gram", "candidate", "confirmed"]
CLASHING += ["_id", "_hash", "_doc", "_masked", "_text", "_changed", "_name", "_order", "_bucket", "_before", "_place", "_block", "_plan", "row"]


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) or (doc_id, text, source) rows, with clashing extra columns."""

    def build(rows):
        rows = [(*r, "a")[:3] + ("x",) * len(CLASHING) for r in rows]
        extra = ", ".join(f"{c} string" for c in CLASHING)
        return spark.createDataFrame(rows, f"doc_id long, text string, source string, {extra}").repartition(3)

    return build


@pytest.fixture(scope="session")
def prose():
    """Repeatable made-up prose."""
    import random

    def write(seed, words):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("aeioustrnl", k=rng.randint(2, 9))) for _ in range(words))

    return write
