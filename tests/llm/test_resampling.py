"""Drawing documents like a target corpus, against features that are cut out and hashed one by one."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from cohortflow.llm.batches import text_bytes
from cohortflow.llm.resampling import resample, run_buckets

# Made-up texts, odd ones included.
ODD = [None, "", " ,.", "One", "one TWO", "maKİ ÀÉ éa9 b-c", "a" * 70_000 + " b " + "c" * 300, "x y " * 3000, "tab\tnew\nline", "end", "start"]
TARGET = ["the cat sat on the mat", "the cat ate", None, ""]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_buckets_equal_those_of_runs_hashed_alone():
    texts = ODD + ["".join(np.random.default_rng(1).choice(list("aB é,1 \n"), 5000))]
    for row, data, offsets in text_bytes(pa.array(texts)):
        bucket, at, n_words = run_buckets(data, offsets)
        for i in range(len(offsets) - 1):
            words, expected = features(texts[row + i])
            assert n_words[i] == words
            assert Counter(bucket[at == i].tolist()) == Counter(expected)


def drawn(ids, texts):
    found = {}
    docs = [features(t) for t in texts]
    s, t = Counter(b for _, f in docs for b in f), Counter(b for text in TARGET for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    for i, (words, f) in zip(ids, docs):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        found[i] = [words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    fit = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-found[i][3], i))
    rank = {i: k + 1 for k, i in enumerate(fit[:len(fit) * 5 // 100])}
    return {i: (*x, rank.get(i)) for i, x in found.items()}


def test_draw_equals_a_plain_draw(spark, make_docs):
    texts = ODD + [" ".join(f"{w}{(i * k) % 50}" for k in range(15)) + " the cat sat on mats" * (i % 3) for i, w in enumerate(["w", "the"] * 150)]
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    rows = resample(make_docs(texts), target).collect()
    expected = drawn(range(len(texts)), texts)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert sum(x[-1] is not None for x in expected.values()) > 3


def test_repeated_null_ids_and_empty_tables(spark, make_docs):
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    docs = make_docs(["the cat sat on the mat " * 5] * 40, ids=[7] * 20 + [None] * 20)
    rows = resample(docs, target).collect()
    assert len(rows) == 40 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert resample(docs.where("false"), target).count() == 0
    assert resample(docs, target.where("false")).count() == 40
