"""Near-duplicate joins against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from rows import SCHEMA, documents, prose

from edulake.llm import shingle_join, vector_join


def roots(ids, linked):
    """The smallest id that each one reaches, by repeated merging."""
    least = dict(zip(range(len(ids)), ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_shingle_join_finds_all_links(spark):
    base = prose(1, 120).split()
    chain = [" ".join(base[k:] + prose(50 + k, 4 * k).split()) for k in range(0, 30, 3)]
    passage = prose(2, 60)
    texts = [None, "", " \n\t", "one two", "One TWO", "one two three", *chain, chain[0].upper(), chain[0],
             *(f"{prose(100 + k, 40)} {passage} {prose(200 + k, 40)}" for k in range(8)), prose(3, 20_000), "word " * 300]
    sets = [shingles(t) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = roots(range(len(texts)), linked)
    got = {r.doc_id: r for r in shingle_join.near_duplicates(documents(spark, texts)).collect()}
    assert {k: r.component_id for k, r in got.items()} == want
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in enumerate(sets)}


def test_shingle_join_of_nothing(spark):
    assert shingle_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_meetings_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "MEMBERS_PER_BLOCK", 4)
    base = prose(5, 200).split()
    texts = [" ".join([*base[:k], "changed", *base[k + 1:]]) for k in range(20, 180, 8)]
    got = shingle_join.near_duplicates(documents(spark, texts)).collect()
    assert len(got) == len(texts) and {r.component_id for r in got} == {0}


def test_vector_join_matches_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 64))
    near = np.concatenate([c + s * rng.standard_normal((6, 64)) for c, s in zip(centres, np.linspace(0.02, 0.2, 12))])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(near)]
    rows += [(100 + k, near[0].tolist(), 0) for k in range(5)]
    rows += [(200, None, 0), (201, [0.0] * 64, 0), (202, [float("nan")] * 64, 0), (203, near[0].tolist(), None),
             (204, [None] * 64, 0), (205, [], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = [k for k, (i, _, _) in enumerate(rows) if i < 200]
    unit = {k: np.array(rows[k][1]) / np.linalg.norm(rows[k][1]) for k in usable}
    linked = [(a, b) for a in usable for b in usable if a > b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    want = roots([r[0] for r in rows], linked)
    got = {r.vec_id: r for r in vector_join.near_duplicate_vectors(frame).collect()}
    assert len(linked) > 30
    for k, (vec_id, _, _) in enumerate(rows):
        assert (got[vec_id].component_id, got[vec_id].kept) == (want[k], want[k] == vec_id)
        assert got[vec_id].n_links == sum(k in pair for pair in linked)


@pytest.mark.parametrize("hit, recall", [(0.9, 0.99), (0.98, 0.9999)])
def test_enough_hits_keeps_the_recall(hit, recall):
    need = vector_join.enough_hits(32, hit, recall)
    hits = np.random.default_rng(0).binomial(32, hit, 400_000)
    assert (hits >= need).mean() > recall - 2e-3 > (hits > need + 1).mean() - 0.05
