"""Draw the documents whose word runs resemble those of a target corpus.

Every run of one to three words is a feature, filed by its CRC32. Buckets that are commoner in the target than
in the documents gain weight, and random noise added to a document's total turns "the highest scores" into a
draw without replacement in proportion to the weights.

A text is scanned once. The words are put one space apart and the running CRC before every word and after it
is kept. A CRC is linear, so the CRC of any run follows from the two running values at its ends: shift the first
one over the run's length and cancel it. No run is ever cut out or hashed by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import text_bytes
from cohortflow.llm.storage import saved
from cohortflow.operators.ranking import count_before

BUCKETS = 10_000
#: Words in the longest run.
RUN_WORDS = 3
#: Share of the eligible documents to draw, and words that make a document eligible.
DRAWN_PERCENT, LEAST_WORDS = 5, 20
SEED = 42

_ONES = np.uint32(0xFFFFFFFF)
#: Bytes scanned one after the other; all pieces of that length advance together.
_PIECE = 256
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _byte_table() -> np.ndarray:
    """What each value of the lowest byte adds to a CRC32 as the next byte is read."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


_BYTE = _byte_table()


@lru_cache(maxsize=None)
def _shifts(level: int) -> np.ndarray:
    """``[d, k, v]``: the value ``v`` of byte ``k`` of a CRC, moved over ``d * 256 ** level`` bytes of zero."""
    table = np.empty((256, 4, 256), np.uint32)
    table[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for d in range(1, 256):
        last = table[d - 1]
        table[d] = _moved(_moved(last, 255, level - 1), 1, level - 1) if level else _BYTE[last & 255] ^ (last >> np.uint32(8))
    return table


def _moved(crc: np.ndarray, digit: np.ndarray | int, level: int) -> np.ndarray:
    table = _shifts(level)
    return (table[digit, 0, crc & 255] ^ table[digit, 1, (crc >> np.uint32(8)) & 255]
            ^ table[digit, 2, (crc >> np.uint32(16)) & 255] ^ table[digit, 3, crc >> np.uint32(24)])


def _shifted(crc: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Each CRC register after as many more bytes of zero as ``zeros`` says."""
    level = 0
    while zeros.any():
        crc = _moved(crc, zeros & 255, level)
        zeros, level = zeros >> 8, level + 1
    return crc


def _running_crc(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The CRC register, started from 0, after the first ``at`` bytes of ``data``."""
    n = len(data) // _PIECE + 1
    pieces = np.zeros(n * _PIECE, np.uint8)
    pieces[:len(data)] = data
    columns = np.ascontiguousarray(pieces.reshape(n, _PIECE).T)
    inside = np.zeros((_PIECE + 1, n), np.uint32)
    for k in range(_PIECE):
        inside[k + 1] = _BYTE[(inside[k] ^ columns[k]) & 255] ^ (inside[k] >> np.uint32(8))
    # What earlier pieces leave in the register, added up over 1, 2, 4, ... pieces.
    carried, reach = np.append(np.uint32(0), inside[_PIECE, :-1]), 1
    while reach < n:
        carried[reach:] ^= _shifted(carried[:-reach], np.full(n - reach, reach * _PIECE))
        reach *= 2
    piece, k = np.divmod(at, _PIECE)
    return _shifted(carried[piece], k) ^ inside[k, piece]


def run_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words and the row it is in, and the number of words in each row.

    Row ``i`` is the UTF-8 text ``data[offsets[i]:offsets[i + 1]]``.
    """
    in_word = _IN_WORD[data]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = in_word[first]
    word_row = np.searchsorted(offsets, np.flatnonzero(begins), "right") - 1
    n_words = np.bincount(word_row, minlength=len(offsets) - 1)

    # Lower-cased words, each after one space.
    number = np.cumsum(begins)[in_word]
    line = np.full(len(number) + len(word_row), ord(" "), np.uint8)
    line[np.arange(len(number)) + number] = _LOWER[data[in_word]]
    start = np.flatnonzero(begins[in_word]) + np.arange(len(word_row)) + 1
    end = np.append(start[1:] - 1, len(line))[:len(start)]
    before, after = _running_crc(line, start) ^ _ONES, _running_crc(line, end)

    buckets, rows = [], []
    for more in range(RUN_WORDS):
        head = np.flatnonzero(word_row[:len(word_row) - more] == word_row[more:])
        tail = head + more
        crc = after[tail] ^ _shifted(before[head], end[tail] - start[head]) ^ _ONES
        buckets.append(crc % BUCKETS)
        rows.append(word_row[head])
    return np.concatenate(buckets), np.concatenate(rows), n_words


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of words all texts of ``docs`` hold in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in text_bytes(batch.column(0)):
                found += np.bincount(run_buckets(data, offsets)[0], minlength=BUCKETS)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in ``target``, rounded down; one is added to all counts."""
    s_all, t_all = int(docs.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(docs.tolist(), target.tolist())])


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Words are runs of ASCII letters, lower-cased, digits and characters beyond ASCII. ``weight`` adds up the
    gains of a document's runs of one to three words, repeats included. ``score`` adds noise that depends on the
    id alone, so reruns agree. ``rank`` numbers the drawn documents from 1, the highest score first and smaller
    ids first among equal ones; it is null for the rest. Five in a hundred of the documents with at least 20
    words are drawn.

    A null or empty text has no words and a weight of 0. A null id has noise of its own and comes first among equal
    scores. Rows that repeat an id are drawn one by one. Other columns are ignored. Without any target text, rarer
    buckets gain. An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_bytes(batch.column("text")):
                bucket, row, n_words = run_buckets(data, offsets)
                n = len(n_words)
                weight = np.bincount(row, gains[bucket], n).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[at:at + n], pa.array(n_words), pa.array(np.bincount(row, minlength=n)), pa.array(weight)],
                    ["id", "n_words", "n_features", "weight"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    key = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = saved(source.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long").select(
        "*", (F.col("n_words") >= LEAST_WORDS).alias("eligible"),
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score")), "scores")

    drawn = scored.where("eligible").count() * DRAWN_PERCENT // 100
    placed = count_before(scored.withColumn("falling", -F.col("score")), ["eligible"], "falling", ["id"])
    rank = F.when(F.col("eligible") & (F.col("before") < drawn), F.col("before") + 1)
    return placed.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", rank.alias("rank"))
