"""Language of documents from a bidirectional gated recurrent network over bytes.

Two small recurrent layers read each stretch of text from either end. Together they give every byte a
probability per language, and a document's prediction is the mean over all its bytes. The network learns
on the Spark driver from a bounded sample of labelled passages, by backpropagation through time in numpy,
and predicts in batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import release_after, text_bytes

#: Bytes that the network reads in one stretch.
STRETCH = 64
HIDDEN = 8
#: Training passages per language, one from each sampled document.
PASSAGES = 1500
STEPS, BATCH, RATE = 250, 256, 0.02
#: Stretches predicted at once.
BLOCK = 1024
UNKNOWN = "und"


@dataclass
class Network:
    """Weights of both directions and of the output layer, as output by input.

    ``inputs`` maps a byte to the reset, update and candidate units, ``recurrent`` does so for the state.
    """

    languages: list[str]
    inputs: np.ndarray  # direction, units, byte
    recurrent: np.ndarray  # direction, units, state
    output: np.ndarray  # direction, language, state
    bias: np.ndarray


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: the shape of tanh at a third of its time. Its slope is (1 - |y|) squared."""
    x /= 1 + np.abs(x)
    return x


def _slope(y: np.ndarray) -> np.ndarray:
    return (1 - np.abs(y)) ** 2


def _states(x: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> Iterator[np.ndarray]:
    """Hidden states (state by stretch) of one direction, step by step; ``x`` holds bytes as step by stretch.

    The yielded array is overwritten by the next step; ``trace`` gets copies.
    """
    h = np.zeros((HIDDEN, x.shape[1]), inputs.dtype)
    at = np.empty((3 * HIDDEN, x.shape[1]), inputs.dtype)
    for_gates, for_candidate = recurrent[:2 * HIDDEN].copy(), recurrent[2 * HIDDEN:].copy()
    for step in x:
        np.take(inputs, step, axis=1, out=at, mode="clip")
        gates = at[:2 * HIDDEN]
        gates += for_gates @ h
        _squash(gates)
        gates *= 0.5
        gates += 0.5
        reset, update, candidate = gates[:HIDDEN], gates[HIDDEN:], at[2 * HIDDEN:]
        candidate += for_candidate @ (reset * h)
        _squash(candidate)
        before = h.copy() if trace is not None else h
        h += update * (candidate - h)
        if trace is not None:
            trace.append((before, reset.copy(), update.copy(), candidate.copy(), h.copy()))
        yield h


def position_probabilities(net: Network, x: np.ndarray) -> np.ndarray:
    """Probability of each language at each byte, as step by language by stretch."""
    logits = np.empty((len(x), len(net.languages), x.shape[1]), net.inputs.dtype)
    for t, h in enumerate(_states(x, net.inputs[0], net.recurrent[0])):
        np.matmul(net.output[0], h, out=logits[t])
    for t, h in enumerate(_states(x[::-1], net.inputs[1], net.recurrent[1])):
        logits[-1 - t] += net.output[1] @ h
    return _softmax(logits, net.bias)


def _softmax(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits += bias[:, None]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _gradients(net: Network, x: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    traces: tuple[list, list] = ([], [])
    for d, order in enumerate((x, x[::-1])):
        for _ in _states(order, net.inputs[d], net.recurrent[d], traces[d]):
            pass
    error = _softmax(np.stack([net.output[0] @ f[-1] + net.output[1] @ b[-1] for f, b in zip(traces[0], reversed(traces[1]))]), net.bias)
    error[:, label, np.arange(len(label))] -= 1
    error /= x.size
    grads = [np.zeros_like(w) for w in (net.inputs, net.recurrent, net.output)] + [error.sum(axis=(0, 2))]
    for d, (order, errors) in enumerate(((x, error), (x[::-1], error[::-1]))):
        recurrent, carried = net.recurrent[d], np.zeros((HIDDEN, x.shape[1]), net.inputs.dtype)
        units = np.empty((len(x), 3 * HIDDEN, x.shape[1]), net.inputs.dtype)
        for t in range(len(x) - 1, -1, -1):
            before, reset, update, candidate, after = traces[d][t]
            grads[2][d] += errors[t] @ after.T
            dh = carried + net.output[d].T @ errors[t]
            units[t, 2 * HIDDEN:] = dh * update * _slope(candidate)
            through = recurrent[2 * HIDDEN:].T @ units[t, 2 * HIDDEN:]
            units[t, :HIDDEN] = through * before * 0.5 * _slope(2 * reset - 1)
            units[t, HIDDEN:2 * HIDDEN] = dh * (candidate - before) * 0.5 * _slope(2 * update - 1)
            carried = dh * (1 - update) + through * reset + recurrent[:2 * HIDDEN].T @ units[t, :2 * HIDDEN]
            grads[1][d][:2 * HIDDEN] += units[t, :2 * HIDDEN] @ before.T
            grads[1][d][2 * HIDDEN:] += units[t, 2 * HIDDEN:] @ (reset * before).T
        for unit in range(3 * HIDDEN):
            grads[0][d][unit] = np.bincount(order.ravel(), units[:, unit].ravel(), 256)
    return grads


def train(passages: list[tuple[bytes, str]], steps: int = STEPS, seed: int = 0) -> Network:
    """A network that tells apart the languages of ``passages``. Without passages it knows no language."""
    passages = sorted(passages)
    languages = sorted({language for _, language in passages})
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = Network(languages, draw(2, 3 * HIDDEN, 256), draw(2, 3 * HIDDEN, HIDDEN), draw(2, len(languages), HIDDEN),
                  np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return net
    padded = [np.frombuffer(text.ljust(STRETCH), np.uint8) for text, _ in passages]
    by_language = [[i for i, (_, language) in enumerate(passages) if language == name] for name in languages]
    weights = [net.inputs, net.recurrent, net.output, net.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        label = rng.integers(0, len(languages), BATCH)
        texts = [padded[by_language[k][rng.integers(len(by_language[k]))]] for k in label]
        x = np.stack([t[(at := rng.integers(len(t) - STRETCH + 1)):at + STRETCH] for t in texts], axis=1)
        for w, g, m, s in zip(weights, _gradients(net, x, label), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= RATE * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def document_probabilities(net: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probability of each language over all bytes of each row; zeros for an empty row."""
    length = np.diff(offsets)
    per_row = -(-length // STRETCH)
    row = np.repeat(np.arange(len(length)), per_row)
    k = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    # The last stretch of a row ends with the row, so that it is full; bytes read before count once.
    start = np.maximum(np.minimum(k * STRETCH, length[row] - STRETCH), 0)
    fresh, end = k * STRETCH - start, np.minimum(length[row] - start, STRETCH)
    data = np.append(data, np.full(STRETCH, 32, np.uint8))
    total = np.zeros((len(length), len(net.languages)))
    steps = np.arange(STRETCH)[:, None]
    for at in range(0, len(row), BLOCK):
        part = slice(at, at + BLOCK)
        x = data[offsets[row[part]] + start[part] + steps]
        inside = (steps >= fresh[part]) & (steps < end[part])
        x = np.where(steps < end[part], x, np.uint8(32))
        sums = (position_probabilities(net, x) * inside[:, None]).sum(axis=0).T
        np.add.at(total, row[part], sums)
    return total / np.maximum(length, 1)[:, None]


def training_passages(docs: DataFrame, lang_col: str, text_col: str, usable: Column) -> list[tuple[bytes, str]]:
    """One passage from each of a sample of different texts per language, chosen by a hash of the text.

    Copies count once, so a text that comes often neither crowds out the others nor enlarges the sample.
    """
    labelled = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).withColumn("hash", F.xxhash64("text"))
    counts = labelled.select("lang", "hash").distinct().groupBy("lang").count()
    draw = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.char_length("text") - 4 * STRETCH, F.lit(1))).cast("int") + 1
    chosen = labelled.join(F.broadcast(counts), "lang").where(draw * F.col("count") < PASSAGES)
    rows = chosen.select("lang", "hash", F.substring("text", start, F.lit(4 * STRETCH)).alias("passage")).distinct().collect()
    return [(r["passage"].encode(), r["lang"]) for r in rows if r["passage"].strip()]


def identify_languages(docs: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """One row per input row: the id, ``lang_pred`` and ``score``, the mean probability of that language.

    The network learns from the rows of ``docs`` where ``usable`` holds and both text and language are known;
    the language is not used otherwise. A null text, or one without letters, is ``und`` with score 0, as is
    every text if there is nothing to learn from. Repeated rows are each predicted. Other columns are ignored.
    """
    net = train(training_passages(docs, lang_col, text_col, F.lit(True) if usable is None else usable))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_predictor(net), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def _predictor(net: Network):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*net.languages, UNKNOWN], object)
        for batch in batches:
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & bool(net.languages)
            best, score = np.full(len(known), len(net.languages)), np.zeros(len(known))
            for row, data, offsets in text_bytes(batch.column("text")) if known.any() else ():
                shares = document_probabilities(net, data, offsets)
                part = slice(row, row + len(shares))
                best[part] = np.where(known[part], shares.argmax(axis=1), best[part])
                score[part] = np.where(known[part], np.minimum(shares.max(axis=1), 1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    return predict


def keep_languages(docs: DataFrame, languages: list[str] | None = None, min_score: float = 0.4, text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` in one of ``languages`` (any learned one by default), with all columns as they were.

    Texts without letters and texts that fit no language well go.
    """
    net = train(training_passages(docs, lang_col, text_col, F.lit(True)))
    columns = docs.columns
    wanted = set(net.languages if languages is None else languages)
    at = columns.index(text_col)

    @release_after
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(at)
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False)
            judged = pa.RecordBatch.from_arrays([pa.array(range(len(text))), text, letters], ["id", "text", "has_letter"])
            (result,) = _predictor(net)(iter([judged]))
            good = pc.and_(pc.is_in(result.column("lang_pred"), pa.array(sorted(wanted), pa.string())),
                                   pc.greater_equal(result.column("score"), min_score))
            yield batch.filter(good)

    return docs.mapInArrow(keep, docs.schema)
