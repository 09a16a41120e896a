"""Near-duplicate embeddings by product quantisation.

Vectors are filed under their nearest coarse centre, and what is left after subtracting the centre is stored
as one short code per part of the vector. Each vector then searches the lists whose centres are nearly as
close as its own: a table of distances from the vector to every code ranks a list's vectors by lookups
alone, and those that could be close enough are compared exactly. How many lists that takes is measured on a sample.

Equal vectors are searched once and counted with their number. Lists are searched in blocks of bounded size,
so a crowded list is spread over many tasks. A block reports how many links each vector has and a few links
that hold each group together, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.components import components
from cohortflow.llm.storage import saved

SIMILARITY = 0.9
#: Vectors per list on average, and vectors that each centre is fitted on. Tables beyond 2.5 million vectors get longer lists.
LIST_ROWS, CENTRE_ROWS = 500, 20
#: Least and most vectors to fit centres and codes on, and rounds of fitting.
SAMPLE_ROWS, MOST_SAMPLE_ROWS, ROUNDS = 20_000, 100_000, 8
#: Parts of a vector with a code each, and codes per part.
PARTS, CODES = 8, 64
#: Two unit vectors that are just similar enough lie this far apart. A list beyond a plane that is further away holds no link.
REACH = (2 - 2 * SIMILARITY) ** 0.5
#: Share of the weakest links to find; closer ones are missed less. With 1, every list within reach is searched and no link is lost.
RECALL = 0.999
#: Most vectors in one block of a list.
BLOCK_ROWS = 4_000


@dataclass
class Quantizer:
    centres: np.ndarray
    #: ``codes[p]`` are the code vectors of part ``p``.
    codes: np.ndarray
    #: How far away the plane halfway between the nearest centre and another may be for the other's list to be searched.
    margin: float = REACH

    def planes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each vector, and its distance to the plane halfway to each other centre."""
        distance = (x * x).sum(axis=1)[:, None] - 2 * x @ self.centres.T + (self.centres**2).sum(axis=1)
        own = distance.argmin(axis=1)
        apart = np.sqrt(np.maximum((self.centres**2).sum(axis=1) + (self.centres[own] ** 2).sum(axis=1)[:, None]
                                   - 2 * self.centres[own] @ self.centres.T, 1e-12))
        plane = (distance - distance[np.arange(len(x)), own][:, None]) / (2 * apart)
        plane[np.arange(len(x)), own] = 0
        return own, plane

    def near_lists(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each vector, and whether to search each list for it."""
        own, plane = self.planes(x)
        return own, plane <= self.margin

    def encode(self, residual: np.ndarray) -> np.ndarray:
        parts = np.split(residual, len(self.codes), axis=1)
        return np.stack([((c**2).sum(axis=1) - 2 * p @ c.T).argmin(axis=1) for p, c in zip(parts, self.codes)], axis=1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([c[codes[:, p]] for p, c in enumerate(self.codes)], axis=1)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each vector, in slices, as all distances at once may be too many for memory."""
    own = (centres**2).sum(axis=1)
    return np.concatenate([(own - 2 * x[i:i + 1000] @ centres.T).argmin(axis=1) for i in range(0, len(x), 1000)])


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(ROUNDS):
        near = _nearest(x, centres)
        count = np.bincount(near, minlength=len(centres))
        order = np.argsort(near, kind="stable")
        filled = np.flatnonzero(count)
        centres[filled] = np.add.reduceat(x[order], (np.cumsum(count) - count)[filled]) / count[filled, None]
    return centres


def fit_quantizer(sample: np.ndarray, n_lists: int, recall: float = RECALL, seed: int = 0) -> Quantizer:
    """Fit centres, then codes for what they leave over, then the margin that finds ``recall`` of the weakest links.

    Vectors are padded to a multiple of the parts beforehand.
    """
    rng = np.random.default_rng(seed)
    centres = _k_means(sample, n_lists, rng)
    near = _nearest(sample, centres)
    parts = np.split(sample - centres[near], PARTS, axis=1)
    k = min(CODES, len(sample))
    model = Quantizer(centres, np.stack([_k_means(p, k, rng) for p in parts]))
    if recall < 1:
        model.margin = _margin(model, sample, recall, rng)
    return model


def _margin(model: Quantizer, sample: np.ndarray, recall: float, rng: np.random.Generator) -> float:
    """The margin within which so large a share of made-up partners lies.

    Each partner is just similar enough to its vector, and moved away from it in a direction in which vectors of the
    sample differ. So data that vary in few directions get a wider margin.
    """
    draw = lambda: sample[rng.integers(0, len(sample), 4000)]
    x, away = draw(), draw() - draw()
    away -= (away * x).sum(axis=1)[:, None] * x
    length = np.linalg.norm(away, axis=1)
    moved = length > 1e-9
    x, away = x[moved], away[moved] / length[moved, None]
    if not len(x):
        return REACH
    planes = []
    for i in range(0, len(x), 500):
        partner = _nearest(SIMILARITY * x[i:i + 500] + (1 - SIMILARITY**2) ** 0.5 * away[i:i + 500], model.centres)
        plane = model.planes(x[i:i + 500])[1]
        planes.append(plane[np.arange(len(plane)), partner])
    return min(REACH, float(np.quantile(np.concatenate(planes), recall)))


def _search(queries: np.ndarray, listed: np.ndarray, model: Quantizer, centre: np.ndarray) -> np.ndarray:
    """Which listed vectors (columns) are linked to which queries (rows)."""
    codes = model.encode(listed - centre)
    error = np.linalg.norm(listed - centre - model.decode(codes), axis=1)
    # The product with the coded vector is one table entry per part. It is off by at most the coding error.
    score = np.repeat((queries @ centre)[:, None], len(listed), axis=1)
    for p, (part, code_vectors) in enumerate(zip(np.split(queries, len(model.codes), axis=1), model.codes)):
        score += (part @ code_vectors.T)[:, codes[:, p]]
    row, column = np.nonzero(score + error >= SIMILARITY - 1e-5)
    linked = np.zeros(score.shape, bool)
    for at in range(0, len(row), 100_000):
        r, c = row[at:at + 100_000], column[at:at + 100_000]
        linked[r, c] = np.einsum("ij,ij->i", queries[r], listed[c]) >= SIMILARITY
    return linked


def _report(queries: pd.DataFrame, listed: pd.DataFrame, linked: np.ndarray) -> pd.DataFrame:
    """Links per query, and for each query one link; further ones only where they join separate groups."""
    q, d = queries["node"].to_numpy(), listed["node"].to_numpy()
    linked &= q[:, None] != d[None]
    total = linked @ listed["copies"].to_numpy()
    some = np.flatnonzero(linked.any(axis=1))
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    out = []
    for i in some:
        near = np.flatnonzero(linked[i])
        joined = []
        for node in d[near].tolist():
            a, b = root(int(q[i])), root(node)
            if a != b:
                parent[b] = a
                joined.append(node)
        out.append((int(q[i]), int(total[i]), joined))
    return pd.DataFrame(out, columns=["node", "n_links", "joined"])


def _links(vectors: DataFrame, n: int, count: int, recall: float) -> DataFrame:
    """Links among different vectors of length ``n``: ``node``, ``n_links`` and some of the nodes ``joined`` to it.

    A node has a row for each block in which it has links. ``count`` is the number of vectors.
    """
    lists = max(1, min(round(count / LIST_ROWS), MOST_SAMPLE_ROWS // CENTRE_ROWS))
    share = min(1.0, max(SAMPLE_ROWS, CENTRE_ROWS * lists) / count)
    sample = vectors.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share * 1_000_000).select("vector").toArrow()
    width = -(-n // PARTS) * PARTS

    def unit(column) -> np.ndarray:
        x = np.zeros((len(column), width))
        x[:, :n] = np.stack(column.to_numpy())
        return x / (scale := np.abs(x).max(axis=1, keepdims=True)) / np.linalg.norm(x / scale, axis=1, keepdims=True)

    model = fit_quantizer(unit(sample.column("vector").to_pandas()), min(lists, len(sample)), recall)

    def assign(batches):
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch[i:i + 1000]
                own, near = model.near_lists(unit(part["vector"]))
                yield part.assign(own=own, lists=[np.flatnonzero(r) for r in near])

    filed = saved(vectors.mapInPandas(assign, "node long, vector array<double>, copies long, own int, lists array<int>"), "lists")
    sizes = filed.groupBy("own").count().withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS)).select("own", "blocks")
    wanted = filed.select(F.explode("lists").alias("list")).groupBy("list").count().withColumn(
        "query_blocks", F.ceil(F.col("count") / BLOCK_ROWS)).select("list", "query_blocks")
    # One row per list, and their number is bounded.
    plan = sizes.join(wanted, F.col("own") == F.col("list")).select("list", "blocks", "query_blocks")
    each = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    block_of = lambda blocks: F.pmod(F.xxhash64("node", F.lit(1)), F.col(blocks))
    listed = (filed.withColumnRenamed("own", "list").join(F.broadcast(plan), "list")
              .select("list", block_of("blocks").alias("block"), each("query_blocks").alias("query_block"), "node", "vector", "copies"))
    queries = (filed.select("node", "vector", F.explode("lists").alias("list")).join(F.broadcast(plan), "list")
               .select(F.col("list").alias("list"), each("blocks").alias("block"), block_of("query_blocks").alias("query_block"),
                       F.col("node").alias("node"), F.col("vector").alias("vector")))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "n_links": [], "joined": []})
        x, y = unit(left["vector"]), unit(right["vector"])
        return pd.concat([_report(left[i:i + 500], right, _search(x[i:i + 500], y, model, model.centres[key[0]]))
                          for i in range(0, len(left), 500)])

    block = ["list", "block", "query_block"]
    return saved(queries.groupBy(*block).cogroup(listed.groupBy(*block)).applyInPandas(
        search, "node long, n_links long, joined array<long>"), "vector-links")


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """One row per input row: the id, ``n_links`` (other rows at a cosine of 0.9 or more), ``component_id`` (smallest
    id within reach of links, itself included) and ``kept`` (the id is its component's).

    Of links at a cosine of exactly 0.9, the share ``recall`` is found; with 1 no link is lost, but nearly all vectors
    are compared. A vector that is null, empty, zero, or holds a null or non-finite number links with nothing. Vectors
    of different lengths do not link. Rows that repeat an id count as rows of their own. Other columns are ignored. An
    empty table gives an empty result.
    """
    table = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    linkable = F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0)))
    rows = saved(table.select("id", linkable.alias("vector")).select("id", "vector", F.xxhash64("vector").alias("node")), "vectors")
    alone = rows.where("vector is null").select(
        F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    found = rows.where("vector is not null")
    distinct = saved(found.groupBy("node", "vector").agg(F.count("*").alias("copies")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("vector").alias("n")).count().orderBy("n").collect()
    if not lengths:
        return alone
    results = reduce(DataFrame.union, [
        _links(distinct.where(F.size("vector") == row["n"]), row["n"], row["count"], recall) for row in lengths])
    roots = components(results.select(F.col("node").alias("a"), F.explode("joined").alias("b")))
    links = results.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    placed = (
        found.select("id", "node").join(distinct.select("node", "copies"), "node").join(links, "node", "left").join(roots, "node", "left")
        .select("id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")))
    lowest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    return placed.join(lowest, "root").select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")).union(alone)
