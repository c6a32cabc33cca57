"""Sketches that rule out pairs of sets which are not similar."""

import numpy as np

from opsfold.llm.words import may_be_similar, parity_sketches


def test_parity_sketches_lose_no_similar_pair_and_rule_out_most_others(spark):
    rng, bits, percent = np.random.default_rng(3), 1024, 80
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [base]
    for fresh in range(0, 200, 2):  # ever more elements are others
        sets.append(np.unique(np.concatenate([base[fresh:], rng.integers(0, 2**63, fresh, dtype=np.uint64)])))
    sets.append(np.zeros(0, dtype=np.uint64))
    rows = [(i, len(s), p) for i, (s, p) in enumerate(zip(sets, parity_sketches(sets, bits).tolist(), strict=True))]
    frame = spark.createDataFrame(rows, "id int, n_shingles long, parity array<long>")
    kept = frame.alias("x").join(frame.alias("y"), may_be_similar(bits, percent)).where("x.id < y.id").select("x.id", "y.id")
    kept = {tuple(r) for r in kept.collect()}
    shared = {(i, j): len(np.intersect1d(sets[i], sets[j])) for i in range(len(sets)) for j in range(i + 1, len(sets))}
    alike = {p: n / max(len(sets[p[0]]) + len(sets[p[1]]) - n, 1) for p, n in shared.items()}
    assert {p for p, share in alike.items() if share * 100 >= percent} <= kept
    assert not {p for p in kept if alike[p] < 0.65}
