"""Licence scan, quality rules and source mixing against plain Python."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortflow.llm.license_scan import scan_licenses
from cohortflow.llm.license_texts import LICENSE_TEXTS
from cohortflow.llm.quality_rules import Rule, judge_quality, keep_quality, order_rules, passes
from cohortflow.llm.source_mix import mix_sources, mixed_documents, with_sizes

# Made-up texts, odd ones included.
TEXTS = [
    None, "", " \n\t", "All rights reserved.", "ALL RIGHTS RESERVED all rights reserved", "cc\nby CC-BY 4.0 cc", "general public licence",
    "The GNU General Public License, version 3", "Released under the MIT License.", "Released now under the MIT License.",
    "maKİ all rİghts reserved", "one two three four five six seven eight " * 9, "same line here\n" * 6 + "end",
    " ".join(f"word{i}" for i in range(30)), " ".join(f"word{i}" for i in range(30)), " ".join(f"w{i}###" for i in range(40)),
    " ".join(f"w{i}" for i in range(50)) + " w3 w4 w5 w6 w7 w8 w9 w10 w11", "x" * 50_000, "a b " * 20_000,
]
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def scanned(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_phrases_equal_a_plain_search(make_docs):
    rows = scan_licenses(make_docs(TEXTS)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: scanned(t) for i, t in enumerate(TEXTS)}
    labels = {r.doc_id: r.labels for r in rows}
    assert labels[8] == labels[9] == "mit" and labels[7].startswith("gpl") and labels[13] == ""
    assert all(0 <= r.score <= 1 for r in rows)


def test_licence_texts_have_their_place(make_docs):
    # Changed, cut and merely mentioned licences, made up for the test.
    mit = dict(LICENSE_TEXTS)["mit"].split()
    changed = mit[:40] + ["kindly"] + mit[42:]
    texts = ["one two three " + " ".join(changed) + " four five. Released under the MIT License", " ".join(mit[:12]), "He compared the MIT License with others.",
             "See the Apache License, Version 2.0, for a comparison.", "x cc by y cc by", "the " * 3000]
    texts += [f"before {text} after" for _, text in LICENSE_TEXTS]
    found = {r.doc_id: r for r in scan_licenses(make_docs(texts)).collect()}
    n = [scanned(text)[0] for text in texts]
    longest = max(found[0].spans, key=lambda s: s.end - s.start)
    assert found[0].labels == "mit" and (longest.start, longest.end) == (3, n[0] - 7) and 0.9 < longest.covers < 1
    assert found[0].spans[-1][:3] == (n[0] - 5, n[0], "mit")
    assert [found[i].labels for i in (1, 2, 3, 5)] == [""] * 4 and found[1].spans == []
    assert [s[:3] for s in found[4].spans] == [(1, 3, "cc-by"), (4, 6, "cc-by")]
    for i, (label, _) in enumerate(LICENSE_TEXTS, 6):
        assert (1, n[i] - 1, label, 1.0) in [tuple(s) for s in found[i].spans]
        assert set(found[i].labels.split(",")) - {"gpl"} == {label}


def test_repeated_rows_and_empty_tables(make_docs):
    docs = make_docs(["all rights reserved"] * 3 + ["other"], ids=[7, 7, 7, None])
    assert sorted((str(r.doc_id), r.n_base) for r in scan_licenses(docs).collect()) == [("7", 1)] * 3 + [("None", 0)]
    empty = docs.where("false")
    assert scan_licenses(empty).count() == judge_quality(empty).count() == mixed_documents(empty).count() == 0


def test_measures_equal_a_plain_count(make_docs):
    rows = judge_quality(make_docs(TEXTS)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: measured(t) for i, t in enumerate(TEXTS)}
    assert not any(r.kept and r.base_failed for r in rows)
    kept = {r.doc_id for r in rows if r.kept}
    assert {13, 14} <= kept and 15 not in kept
    docs = make_docs(TEXTS)
    left = keep_quality(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept


def test_rules_that_reject_more_for_less_come_first(spark):
    # Made-up texts; the slow rule and the quick one reject the same, and one rejects nothing.
    sample = spark.createDataFrame([("word " * 3000 + str(i),) for i in range(100)], "text string").cache()
    text = F.col("text")
    rules = [Rule("never", F.length(text) < 0), Rule("slow", F.regexp_count(text, F.lit("(w?o?r?d?)*x|d|[0-9]")) > 0), Rule("quick", F.length(text) > 9)]
    order = order_rules(sample, rules)
    assert order[0] == "quick" and set(order) == {"never", "slow", "quick"}
    assert sample.where(passes(rules, order)).count() == sample.where(passes(rules, order[::-1])).count() == 0


def shares(sizes, limit=3):
    """Targets by handing out what is left over, again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and free:
        total, spare = sum(weight[s] for s in free), 0.0
        for s in sorted(free, key=str):
            target[s] += left * weight[s] / total
            if target[s] >= limit * sizes[s]:
                spare += target[s] - limit * sizes[s]
                target[s] = limit * sizes[s]
                free = free - {s}
        left = spare
    return target


def test_mix_meets_its_targets(make_docs):
    sources = ["b"] * 300 + ["a"] * 60 + [None] * 20 + ["z"] * 4 + ["é"] * 100
    texts = ["word " * (i * 7 % 40) for i in range(len(sources))]
    docs = make_docs(texts, sources)
    rows = mix_sources(with_sizes(docs).drop("row").checkpoint()).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    target = shares(sizes)
    assert {r.source: pytest.approx(r.target) for r in rows} == target
    assert all(abs(taken[s] - target[s]) <= 40 for s in sizes)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.id: r.copies for r in rows if r.copies})


def test_a_document_is_taken_as_often_as_expected_over_many_seeds(make_docs):
    # One document holds half of its source's words.
    docs = make_docs(["word " * 30] + ["word " * 3] * 10 + ["word " * 30], ["a"] * 11 + ["b"])
    sized = with_sizes(docs).drop("row").checkpoint()
    runs = [{r.id: r for r in mix_sources(sized, seed).collect()} for seed in range(16)]
    for doc in (0, 5, 10):
        assert runs[0][doc].target / runs[0][doc].source_size == 0.5
        assert {run[doc].copies for run in runs} == {0, 1}
        assert 4 <= sum(run[doc].copies for run in runs) <= 12
