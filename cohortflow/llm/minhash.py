"""Near-duplicate documents by weighted minhash over five-word shingles.

A document is the multiset of its shingles. Its signature comes from Poisson processes: each shingle sends
points in time, each point aimed at one register at random, at a rate that follows the shingle's count. A
register keeps its first point, so two documents agree in a register with a probability equal to their
weighted Jaccard similarity. Counts are split into strips of levels, (0, 1], (1, 2], (2, 4], (4, 8] and so
on, each with a process of its own whose points carry a level; a document sees the points up to its count.
Points come in order of time and stop once every register is filled, so a document costs its length plus a
constant, not its length times the number of registers.

Bands of registers bring candidates together. In each bucket, every text is compared with one pivot, which
is enough for a group of near copies however large it is. Texts in one bucket that this leaves in different
components are then compared with each other. Every link is verified on the full multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import mixed, release_after, text_bytes, word_hashes
from cohortflow.llm.components import components
from cohortflow.llm.storage import saved

SHINGLE = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, a pair misses all bands less than once in 1,000.
BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
#: Texts of one bucket compared in one task, their elements on average, and elements looked at together.
BLOCK_ROWS, BLOCK_ELEMENTS, COLUMNS = 300, 1_000_000, 4096
#: Rows of a batch copied at once to leave out repeated texts. It bounds memory only.
COPIED_ROWS = 500

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _shingles(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of five-word windows, and the row of each. A row of one to four words has one shingle of them all."""
    counts = np.diff(offsets)
    per_row = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), per_row)
    start = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + offsets[row]
    value = np.zeros(len(row), np.uint64)
    for k in range(SHINGLE):
        at = start + k
        inside = at < offsets[row + 1]
        value = mixed(value * _GOLDEN + np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(k))) if len(hashes) else value
    return value, row


def signatures(value: np.ndarray, count: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
    """Signatures of ``n_rows`` multisets, given as distinct ``value`` with ``count`` per ``row``.

    A row without elements has a signature of zeros.
    """
    low, strip = 0, 0
    parts = []
    while len(at := np.flatnonzero(count > low)):
        width = max(1, low)
        parts.append((at, np.full(len(at), low), np.full(len(at), width), np.full(len(at), strip)))
        low, strip = low + width, strip + 1
    registers = np.zeros(n_rows * REGISTERS, np.uint64)
    if not parts:
        return registers.reshape(n_rows, REGISTERS)
    item, low, width, strip = (np.concatenate(x) for x in zip(*parts))
    seed = mixed(value[item] + strip.astype(np.uint64) * _GOLDEN)
    limit, owner, rate = count[item], row[item], 1.0 / (width * REGISTERS)
    total = np.bincount(row, count, n_rows)
    first = np.full(n_rows * REGISTERS, np.inf)
    # Up to this time all registers of a row are likely to be filled; rows with an empty one go on.
    horizon = (np.log(REGISTERS) + 2) / np.maximum(total, 1)
    clock, drawn = np.zeros(len(seed)), np.zeros(len(seed), np.uint64)
    active = np.arange(len(seed))
    waiting = [np.zeros(0, np.int64)]
    while len(active):
        while len(active):
            drawn[active] += np.uint64(1)
            point = mixed(seed[active] + drawn[active] * _GOLDEN)
            clock[active] -= np.log(((point >> np.uint64(11)) + 0.5) / 2.0**53) * rate[active]
            late = clock[active] > horizon[owner[active]]
            waiting.append(active[late])
            active, point = active[~late], point[~late]
            mark = mixed(point + _GOLDEN)
            level = low[active] + 1 + ((mark >> np.uint64(32)) % width[active].astype(np.uint64)).astype(np.int64)
            seen = level <= limit[active]
            to = owner[active[seen]] * REGISTERS + (mark[seen] & np.uint64(0xFFFFFFFF)).astype(np.int64) % REGISTERS
            when = clock[active[seen]]
            np.minimum.at(first, to, when)
            won = first[to] == when
            registers[to[won]] = point[seen][won]
        short = np.isinf(first).reshape(n_rows, REGISTERS).any(axis=1) & (total > 0)
        rest = np.concatenate(waiting)
        rest = rest[short[owner[rest]]]
        # The point that was past the old horizon is drawn again from the same clock and counter.
        waiting = []
        horizon = horizon * 2
        point = mixed(seed[rest] + drawn[rest] * _GOLDEN)
        clock[rest] += np.log(((point >> np.uint64(11)) + 0.5) / 2.0**53) * rate[rest]
        drawn[rest] -= np.uint64(1)
        active = rest
    return registers.reshape(n_rows, REGISTERS)


@release_after
def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the band keys and the elements of its multiset; a text that the task has met before has neither."""
    met: set[int] = set()
    for batch in batches:
        keys = batch.column("text_hash").to_numpy(zero_copy_only=False)
        fresh = np.zeros(len(keys), bool)
        for i, key in enumerate(keys.tolist()):
            if key not in met:
                met.add(key)
                fresh[i] = True
        parts = (batch.slice(at, COPIED_ROWS).filter(pa.array(fresh[at:at + COPIED_ROWS])) for at in range(0, len(keys), COPIED_ROWS))
        for picked, (start, data, offsets) in ((part, piece) for part in parts for piece in text_bytes(part.column("text"))):
            n = len(offsets) - 1
            value, row = _shingles(*word_hashes(data, offsets))
            order = np.lexsort((value, row))
            value, row = value[order], row[order]
            new = np.ones(len(value), bool)
            new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(value)))
            bands = signatures(value[at], count, row[at], n).reshape(n, BANDS, ROWS)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
            for r in range(ROWS):
                key = mixed(key * _GOLDEN + bands[:, :, r])
            # The k-th copy of a shingle is an element of its own, so a multiset becomes a set.
            copy = np.arange(len(value)) - np.repeat(at, count)
            element = (mixed(value + copy.astype(np.uint64) * _GOLDEN) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            ends = np.searchsorted(row, np.arange(n + 1))
            yield pa.RecordBatch.from_arrays([
                picked.column("text_hash")[start:start + n],
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(key.view(np.int64).ravel())),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(element)),
            ], ["node", "bands", "elements"])


def _verified(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose multisets overlap enough."""
    side = lambda name: elements.select(F.col("node").alias(name), F.col("elements").alias(f"elements_{name}"))
    common = F.size(F.array_intersect("elements_a", "elements_b"))
    either = F.size("elements_a") + F.size("elements_b") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").where(common >= SIMILARITY * either).select("a", "b")


def _links_in_block(block: pa.Table) -> pa.Table:
    """Links between different components among the rows of ``block``, one for each two components."""
    size = pc.list_value_length(block["elements"]).to_numpy()
    column = np.unique(pc.list_flatten(block["elements"]).to_numpy(), return_inverse=True)[1]
    shared = np.bincount(column) > 1
    row, column = np.repeat(np.arange(len(size)), size)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(size), len(size)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        held = np.zeros((len(size), COLUMNS), np.float32)
        held[row[part], column[part] - first] = 1
        common += held @ held.T
    component = np.unique(block["root"].to_numpy(), return_inverse=True)[1]
    a, b = np.nonzero((common >= SIMILARITY * (size[:, None] + size - common)) & (component[:, None] < component))
    one = np.unique(component[a] * len(size) + component[b], return_index=True)[1]
    node = block["node"].to_numpy()
    return pa.table({"a": node[a[one]], "b": node[b[one]]})


def _links_across(members: DataFrame, elements: DataFrame) -> DataFrame:
    """Links between texts of one ``band`` in different components.

    Large buckets are split, and every two of their blocks meet in a task. Only links leave it.
    """
    size = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_ELEMENTS)
    blocks = members.groupBy("band").agg(F.ceil(size).alias("blocks"))
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))
    placed = (members.select("band", "node", "root").join(blocks, "band").join(elements, "node")
              .select("band", "node", "root", "elements", own.alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
              .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "root", "elements"))
    return placed.groupBy("band", "low", "high").applyInArrow(_links_in_block, "a long, b long").distinct()


def _text_hash(text_col: str):
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def text_classes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``node`` (hash of a text) and ``root`` for every text that has a near copy with another wording."""
    texts = docs.select(F.col(text_col).alias("text"), _text_hash(text_col).alias("text_hash"))
    sketches = saved(texts.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
                     .mapInArrow(_sketch, "node long, bands array<long>, elements array<int>"), "sketches")
    banded = sketches.select("node", F.size("elements").alias("n"), F.explode("bands").alias("band"))
    # Every band draws its own pivots, so a text meets many members of its group.
    drawn = F.struct(F.xxhash64("node", "band").alias("order"), "node", "n")
    buckets = banded.groupBy("band").agg(F.min(drawn).alias("pivot"), F.min("node").alias("low"), F.max("node").alias("high"))
    buckets = buckets.where("low < high").select("band", "pivot")
    members = saved(banded.join(buckets, "band").select("band", "node", "n", "pivot").distinct(), "members")

    alike = lambda n, m: F.least(n, m) >= SIMILARITY * F.greatest(n, m)
    starred = members.where((F.col("node") != F.col("pivot.node")) & alike(F.col("n"), F.col("pivot.n")))
    elements = saved(sketches.join(members.select("node").distinct(), "node", "left_semi")
                     .select("node", "elements").dropDuplicates(["node"]), "elements")
    links = saved(_verified(starred.select(
        F.greatest("node", "pivot.node").alias("a"), F.least("node", "pivot.node").alias("b")).distinct(), elements), "stars")

    roots = components(links)
    placed = (members.join(roots, "node", "left")
              .select("band", "node", "n", F.col("pivot.node").alias("pivot"), F.coalesce("root", "node").alias("root")))
    mixed_buckets = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    # The pivot has met all the others already.
    open_members = saved(placed.where("node <> pivot").join(mixed_buckets, "band", "left_semi"), "open")
    more = saved(_links_across(open_members, elements), "more-links")
    return roots if more.isEmpty() else components(links.union(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``class_id``, ``class_size`` and ``kept``.

    Documents whose five-word shingles overlap by 0.8 or more, counted with repeats, are linked, and chains of
    links form a class. ``class_id`` is the smallest id in it. ``kept`` marks the row to keep: the one whose id
    is the class id. Equal texts are in one class. Texts without words, and null texts, count as equal to
    texts of the same characters only. A null id is never a class id unless the whole class has none. If rows
    repeat an id, all of that id's rows may be marked. An empty table gives an empty result.
    """
    rows, classes = _classes(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    return rows.join(classes, "root").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    roots = text_classes(docs)
    rows = (docs.select("id", _text_hash("text").alias("node")).join(roots, "node", "left")
            .select("id", "node", F.coalesce("root", "node").alias("root")))
    classes = rows.groupBy("root").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return rows, classes


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near copies, with all its columns: the one with the smallest id, null last.

    Rows that share that id are told apart by their text, and of wholly equal ones any may stay.
    """
    roots = text_classes(docs, text_col)
    keys = docs.select(F.col(id_col).alias("id"), _text_hash(text_col).alias("node")).join(roots, "node", "left")
    order = F.struct(F.col("id").isNull().alias("unknown"), F.col("id").alias("id"), F.col("node").alias("node"))
    chosen = (keys.groupBy(F.coalesce("root", "node")).agg(F.min(order).alias("first"))
              .select(F.col("first.id").alias("kept_id"), F.col("first.node").alias("kept_node")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), F.col(id_col).alias("id"), _text_hash(text_col).alias("node"))
    repeated = keys.groupBy("id", "node").count().where("count > 1").select(
        F.col("id").alias("twice_id"), F.col("node").alias("twice_node"))
    same = lambda prefix: (F.col("node") == F.col(f"{prefix}_node")) & F.col("id").eqNullSafe(F.col(f"{prefix}_id"))
    kept = rows.join(chosen, same("kept"), "left_semi")
    once = kept.join(repeated, same("twice"), "left_anti")
    twice = kept.join(repeated, same("twice"), "left_semi").dropDuplicates(["id", "node"])
    return once.union(twice).select("row.*")
