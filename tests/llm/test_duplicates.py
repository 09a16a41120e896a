"""Near-duplicate documents and vectors, and connected components, against all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from cohortflow.llm import vector_dedup
from cohortflow.llm.components import components
from cohortflow.llm.minhash import _sketch, drop_near_duplicates, near_duplicates
from cohortflow.llm.vector_dedup import Quantizer, link_vectors


def lowest(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)] + [(300, 301)] * 3
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    groups = Counter(found.values())
    assert sorted(groups.values()) == [2, 40, 61] and set(groups) <= set(found)


def test_sketching_does_not_copy_a_whole_batch():
    rng = np.random.default_rng(0)
    # Made-up texts of numbers.
    texts = [" ".join(map(str, rng.integers(0, 10**9, 300))) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"text": texts + texts[:5], "text_hash": [*range(3000), *range(5)]})
    usual, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    try:
        found = sum(part.num_rows for part in _sketch(iter([batch])))
    finally:
        pa.set_memory_pool(usual)
    assert found == 3000 and pool.max_memory() < batch.nbytes / 2


def test_near_copies_form_classes(make_docs):
    rng = random.Random(3)
    # Made-up words. Copies change a few of them, so some pairs are just above and some just below the limit.
    texts = [None, "", "short text", "short text", "short  text"]
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3, 5):
            copy = list(base)
            for at in rng.sample(range(120), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts.append("again " * 400)
    texts.append("again " * 420)
    docs = make_docs(texts)
    bags = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").split()) else Counter() for t in texts]
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2)
              if (texts[a] or "") == (texts[b] or "") or (bags[a] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total())]
    want = lowest(range(len(texts)), linked)
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == want
    left = drop_near_duplicates(docs.union(docs))
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))
    assert near_duplicates(docs.where("false")).count() == 0


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 10))
    x[100:200] = x[rng.integers(0, 20, 100)] + rng.normal(size=(100, 10)) * 0.25
    x[200:220] = 5 * x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 10), (902, [float("nan")] * 10), (903, [None] + [1.0] * 9), (904, [1.0]), (905, [float("inf")] * 10)]
    table = spark.createDataFrame(rows + odd + [(0, x[0].tolist())], "vec_id long, embedding array<double>")
    found = link_vectors(table).collect()
    assert len(found) == 307
    unit = np.vstack([x, x[:1]]) / np.linalg.norm(np.vstack([x, x[:1]]), axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    ids = [*range(300), 0]
    want = lowest(set(ids), [(ids[a], ids[b]) for a, b in np.argwhere(near)])
    links = {(ids[i], int(n) - 1, want[ids[i]]) for i, n in enumerate(near.sum(axis=1))}
    assert {(r.vec_id, r.n_links, r.component_id) for r in found if r.vec_id < 900} == links
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in found if r.vec_id >= 900)
    assert link_vectors(table.where("false")).count() == 0


def test_links_along_the_line_between_centres_are_searched():
    # The vectors are 25.8 degrees apart (cosine 0.9003), nearly all of it on one side of the halfway plane.
    angles = np.radians([20, 45.8])
    lists = Quantizer(np.eye(2), [])
    own, searched = lists.near_lists(np.stack([np.cos(angles), np.sin(angles)], axis=1))
    assert own.tolist() == [0, 1] and searched[0, 1]


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [3.0, 0.1, 0.0]), (5, [0.0, 1.0, 0.0]), (6, [1.0, 0.0, 0.1])]
    found = link_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, node string")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (0, 5), 6: (2, 3)}


def test_few_lists_find_nearly_all_of_the_weakest_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", 50)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 32)) * np.linspace(3, 0.3, 32)
    away = x[2000:] - x[:2000]
    unit = lambda v: v / np.linalg.norm(v, axis=1)[:, None]
    first = unit(x[:2000])
    away = unit(away - (away * first).sum(axis=1)[:, None] * first)
    # Each of the last 2000 is a little closer than the limit to one of the first.
    x[2000:] = 0.901 * first + (1 - 0.901**2) ** 0.5 * away
    near = unit(x) @ unit(x).T >= 0.9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in link_vectors(table).collect())
    assert near.sum() - 4000 >= 4000 and 0.99 * (near.sum() - 4000) <= found <= near.sum() - 4000
    assert sum(r.n_links for r in link_vectors(table, recall=1).collect()) == near.sum() - 4000
