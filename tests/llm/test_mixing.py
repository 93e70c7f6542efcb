from collections import Counter

from tablewise.llm import mixing


def test_every_source_stays_within_one_block_of_its_share():
    uneven = {"big": 1 / 3} | {f"s{i:02}": 2 / 57 for i in range(19)}
    many = {f"m{i:04}": 1.0 + i % 7 for i in range(1200)}
    for weights, slots in (({"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}, 2000), (uneven, 6000), (many, 5000)):
        total = sum(weights.values())
        placed = mixing.schedule({s: int(slots * w / total) + 2 for s, w in weights.items()}, weights)
        at = sorted((slot, s) for s, (own, _) in placed.items() for slot in own)
        assert [slot for slot, _ in at] == list(range(len(at)))
        seen = Counter()
        for slot, s in at[:slots]:
            seen[s] += 1
            if slot % 50 == 49:
                assert all(abs(seen[x] - (slot + 1) * w / total) < 1 + 1e-6 for x, w in weights.items())


def test_all_rows_get_a_position_and_weights_hold(documents):
    rows = [(i, None, "big" if i % 3 else "small") for i in range(6000)] + [(9000, None, None), (9000, None, None)]
    docs = documents(rows)
    mixed = mixing.mix_sources(docs, {"big": 0.75, "small": 0.25}, block_rows=4, bucket_rows=500).orderBy("mix_position").collect()
    assert len(mixed) == len(rows) == len({r.mix_position for r in mixed})
    seen = Counter()
    for k, r in enumerate(mixed[:4000], 1):
        seen[r.source] += 1
        assert abs(seen["big"] - 0.75 * k) <= 12
    assert mixing.mix_sources(docs.where("false")).count() == 0
    assert mixing.mix_sources(docs).drop("mix_phase", "mix_position").columns == docs.columns
    own = [c for c in docs.columns if c not in ("doc_id", "text", "source")]
    assert {tuple(r[c] for c in own) for r in mixed} == {("x",) * len(own)}
