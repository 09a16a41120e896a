"""Grade documents with an ordinal regression on hashed text.

Ratings are ordered: 0 for toxic, 1 for poor and 2 for good text. One set of weights over hashed features gives
a document its score, and ordered thresholds turn the score into the probability of each grade or better. The
features are the document's words, and shares of words with a telling shape (ending in symbols, repeated,
all capitals). The model is fitted on the Spark driver from a bounded sample of rated documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import text_bytes, word_hashes

#: Hashed features; the last ones are kept for word shapes.
FEATURES, SHAPES = 1 << 18, 64
#: Rated documents that the model is fitted on.
TRAIN_DOCS = 10_000
#: A feature gets a weight only if the mean grade of its documents is this many standard errors away from that
#: of all. It keeps thousands of rare words from adding up to noise in long documents.
MIN_ERRORS = 4.0
STEPS, RATE, SHRINK = 150, 0.1, 2e-5
GRADES = 3


@dataclass
class Grader:
    weights: np.ndarray
    #: ``thresholds[k]`` is the score at which grade ``k + 1`` or better becomes likely.
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or better, of grade 2 or better and so on, as document by grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def _share_feature(shape: int, flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One feature per row that tells, in eight classes, how many of its words are flagged."""
    total = np.append(0, np.cumsum(flags))
    share = (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
    return FEATURES - SHAPES + 8 * shape + np.searchsorted([0.001, 0.02, 0.05, 0.1, 0.2, 0.4, 0.7], share)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different features of each row end to end, and the row of each."""
    # Case and punctuation are dropped from words, and looked at on their own.
    letter = (data | 32) - np.uint8(97) < 26
    letter |= (data >= 128) | ((data >= 48) & (data < 58))
    plain = np.where(letter, np.where((data >= 65) & (data < 91), data + np.uint8(32), data), np.uint8(32))
    words, word_at = word_hashes(plain, offsets)
    _, token_at = word_hashes(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(word_at))
    again = np.append(False, (words[1:] == words[:-1]) & (row[1:] == row[:-1])) if len(words) else np.zeros(0, bool)
    symbol = np.isin(data, np.frombuffer(b"#*$%&|<>!", np.uint8))
    capital = (data >= 65) & (data < 91)
    rows = np.arange(len(offsets) - 1)
    shapes = [_share_feature(0, again, word_at), _share_feature(1, symbol, offsets), _share_feature(2, capital, offsets),
              FEATURES - SHAPES + 24 + np.searchsorted([1, 5, 10, 20, 50, 200, 1000], np.diff(token_at), "right")]
    key = np.concatenate([row * FEATURES + (words % np.uint64(FEATURES - SHAPES)).astype(np.int64),
                          *[rows * FEATURES + shape for shape in shapes]])
    key = np.unique(key)
    return key % FEATURES, key // FEATURES


def fit(found: np.ndarray, row: np.ndarray, grade: np.ndarray) -> Grader:
    """Fit weights and thresholds to ``grade`` by the likelihood of every grade; ``found`` and ``row`` are as from ``features``."""
    model = Grader(np.zeros(FEATURES), np.arange(GRADES - 1) - 2.0)
    if not len(grade):
        return model
    n = np.bincount(found, minlength=FEATURES)
    shift = np.bincount(found, (grade - grade.mean())[row], FEATURES)
    telling = np.abs(shift) > MIN_ERRORS * (grade.std() + 1e-9) * np.sqrt(n)
    found, row = found[telling[found]], row[telling[found]]
    rated = np.arange(len(grade))
    params = [model.weights, model.thresholds]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1):
        tails = model.tails(np.bincount(row, model.weights[found], len(grade)))
        # A grade's likelihood is the tail that starts at it less the tail that starts above it.
        edges = np.hstack([np.ones((len(grade), 1)), tails, np.zeros((len(grade), 1))])
        start, above = edges[rated, grade], edges[rated, grade + 1]
        likelihood = np.maximum(start - above, 1e-12) * len(grade)
        at_edges = (np.bincount(grade, start * (1 - start) / likelihood, GRADES + 1)
                    - np.bincount(grade + 1, above * (1 - above) / likelihood, GRADES + 1))
        grads = [np.bincount(found, ((start + above - 1) / len(grade))[row], FEATURES) + SHRINK * model.weights, at_edges[1:-1]]
        for p, g, m, s in zip(params, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        model.thresholds.sort()
    return model


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, offsets in text_bytes(batch.column("text")):
            found, row = features(data, offsets)
            at = np.searchsorted(row, np.arange(len(offsets)))
            yield pa.RecordBatch.from_arrays([
                batch.column("grade")[start:start + len(offsets) - 1],
                pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(found, pa.int32()))], ["grade", "found"])


def fit_grader(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Grader:
    """Fit on at most about ``TRAIN_DOCS`` of the documents that ``labels`` (id, ``quality``, ``toxic``) rates.

    A document rated twice counts with its lower grade, and one without either rating is left out.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = labels.select(F.col(id_col).alias("id"), grade.alias("grade")).where("id is not null and grade is not null")
    rated = rated.groupBy("id").agg(F.min("grade").alias("grade"))
    share = TRAIN_DOCS / max(1, rated.count())
    sample = rated.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is bounded, so it can be sent to every executor.
    rows = texts.join(F.broadcast(sample), "id").select("text", "grade").mapInArrow(_featured, "grade int, found array<int>").toArrow()
    lists = rows.column("found").combine_chunks()
    found = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return fit(found.astype(np.int64), row, rows.column("grade").to_numpy().astype(np.int64))


def grade_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``expected_grade`` (0 to 2), ``p_clean`` (grade 1 or better), ``p_good``
    (grade 2) and ``kept``, whether a good grade is likelier than not.

    A null text counts as empty. Repeated rows are each graded. Without any ratings, all documents get the
    same grade and are kept. Other columns are ignored.
    """
    model = fit_grader(docs, labels, id_col, text_col)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in text_bytes(batch.column("text")):
                found, row = features(data, offsets)
                tails = model.tails(np.bincount(row, model.weights[found], len(offsets) - 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[start:start + len(tails)], pa.array(tails.sum(axis=1)), pa.array(tails[:, 0]), pa.array(tails[:, -1])],
                    ["id", "expected_grade", "p_clean", "p_good"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    graded = source.mapInArrow(grade, f"id {kind}, expected_grade double, p_clean double, p_good double")
    return graded.withColumn("kept", F.col("p_good") >= 0.5).withColumnRenamed("id", id_col)
