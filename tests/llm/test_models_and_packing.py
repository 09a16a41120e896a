"""Token packing and counting as exact round trips; learned models by accuracy on texts kept from training."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortflow.llm.language_id import identify_languages, keep_languages, training_passages
from cohortflow.llm.packing import best_two_fit, pack_documents
from cohortflow.llm.quality_model import fit, grade_documents
from cohortflow.llm.queries import piece_places
from cohortflow.llm.token_files import count_tokens
from cohortflow.llm.tokens import WordTokenizer
from cohortflow.llm.url_rules import best_rule, judge_urls, mine_rules

TEXTS = [None, "", "It's a test, isn't it?", "<|endoftext|> in the text", "\x1c odd\x1dspace", "İstanbul ΣΑΣ é", "word " * 5000, "a" * 3000,
         "same", "same"]


def test_words_encode_like_whole_texts(definition):
    whole = Tokenizer.from_str(definition)
    for _ in range(2):
        ids, at = WordTokenizer(definition).encode(pa.array(TEXTS))
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [
            whole.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_packed_pieces_hold_every_document(make_docs, definition):
    whole = Tokenizer.from_str(definition)
    packed = pack_documents(make_docs(TEXTS), definition).checkpoint()
    rows = piece_places(packed).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(documents[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces] == [
            (k, s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes())) for k, s in enumerate(range(0, len(ids), 2048))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    found = defaultdict(list)
    for row in packed.collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == sum(p.length for p in row.pieces)
        for p in row.pieces:
            found[p.id].append((p.start, ids[p.offset:p.offset + p.length]))
    assert {i: [t for _, cut in sorted(cuts) for t in cut] for i, cuts in found.items()} == {
        i: [*whole.encode(text or "", add_special_tokens=False).ids, 0] for i, text in enumerate(TEXTS)}
    assert pack_documents(make_docs(TEXTS).where("false"), definition).count() == 0


def test_two_pieces_replace_a_small_one():
    # Filled greedily, 6 + 3 leaves one place of ten free; 2 + 2 in place of 3 fills it.
    sequence, offset = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1] and sorted(offset[[0, 2, 3]]) == [0, 6, 8]


def test_token_files_without_an_index(spark, tmp_path):
    files = {"a": [5, 6, 0, 0, 7, 8, 9, 0, 4], "b": [0], "c": [], "d": [3] * 25 + [0]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = count_tokens(spark, str(tmp_path), end_id=0, id_bytes=2, block_bytes=6).collect()
    found = sorted((os.path.basename(r.file), r.document, r.start, r.n_tokens, r.ended) for r in rows)
    assert found == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 3, True), ("a", 3, 8, 1, False), ("b", 0, 0, 0, True),
                     ("d", 0, 0, 25, True)]


def made_up(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts(make_docs):
    rng = random.Random(0)
    kinds = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ung", "üb"]}
    langs = [rng.choice(list(kinds)) for _ in range(300)]
    texts = [made_up(rng, kinds[lang], rng.randrange(5, 80)) for lang in langs]
    docs = make_docs([*texts, None, "", "123 !"], langs=[*langs, None, "xx", None])
    rows = identify_languages(docs, usable=docs["doc_id"] < 150).collect()
    unseen = [r.lang_pred == langs[r.doc_id] for r in rows if 150 <= r.doc_id < 300]
    assert sum(unseen) >= 0.97 * len(unseen)
    assert {r.lang_pred for r in rows if r.doc_id >= 300} == {"und"} and all(0 <= r.score <= 1 for r in rows)
    left = keep_languages(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} <= set(range(300)) and left.count() > 290
    assert identify_languages(docs.where("false")).count() == 0


def test_copies_of_a_text_teach_once(make_docs):
    # Made-up texts: one of them makes up nearly all rows of its language.
    texts = ["kato mika"] * 4000 + [f"tomi {i}" for i in range(30)]
    passages = training_passages(make_docs(texts, langs=["xx"] * len(texts)), "lang", "text", F.lit(True))
    assert sorted(passages) == sorted((text.encode(), "xx") for text in set(texts))


def test_grades_of_unrated_texts(spark, make_docs):
    rng = random.Random(1)
    grades = [rng.choice([0, 1, 2, 2, 2]) for _ in range(900)]
    # Made-up prose; an invented insult marks toxic texts, and symbols poor ones.
    texts = [made_up(rng, ["ka", "to", "mi", "re", "su"], 60) + (" zorgfool" if g == 0 else "") for g in grades]
    texts = [t.replace(" ", "### ") if g == 1 else t for t, g in zip(texts, grades)]
    labels = spark.createDataFrame([(i, int(g != 1), int(g == 0)) for i, g in enumerate(grades[:600])], "doc_id long, quality int, toxic int")
    rows = grade_documents(make_docs([*texts, None, ""]), labels).collect()
    right = [r.kept == (grades[r.doc_id] == 2) for r in rows if 600 <= r.doc_id < 900]
    assert len(rows) == 902 and sum(right) >= 0.97 * len(right)
    assert grade_documents(make_docs(texts[:3]), labels.where("false")).count() == 3


def test_grades_without_features_get_their_shares():
    nothing = np.zeros(0, np.int64)
    model = fit(nothing, nothing, np.repeat([0, 1, 2], [10, 30, 60]))
    assert model.tails(np.zeros(1))[0] == pytest.approx([0.9, 0.6], abs=0.01)


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    urls = [None, "no scheme", "http://a.NET/x", "https://b.example.net/en/1?q=http://z", "http://example.com/de/1#top", "http://x.org/fr/2", "http://net",
            "http://xnet/en/"] + [f"http://h{i}.example.com/de/{i}" for i in range(40)] + [f"http://h{i}.example.net/en/{i}" for i in range(40)]
    urls += ["http://other.info/de/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(8)] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "/x", "net/", "block"), ("b.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.com", "/de/1", "example.com/de/", "block"), ("x.org", "/fr/2", "org/fr/", "allow"), ("net", "", None, "allow"), ("xnet", "/en/", None, "allow")]
    assert rows[len(urls) - 1].rule is None and rows[len(urls) - 1].verdict == "block"
    assert judge_urls(pages.where("false")).count() == 0


def test_every_part_of_a_url_can_decide(spark):
    # Made-up sites: only the part named in each pair tells blocked URLs from allowed ones.
    pairs = [("www.{}.example{}/", "pills", "news"), ("www.site.example{1}/a/b/{0}/c", "casino", "library"), ("www.site.example{1}/a?x=1&ref={0}", "spam", "feed")]
    for form, bad, good in pairs:
        urls = [f"http://{form.format(word, end)}" for word, end in ((bad, ".com"), (good, ".org")) for _ in range(20)]
        urls += [f"http://{form.format(word, '.info')}" for word in (bad, good, "other")]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        rows = {r.page_id: r for r in judge_urls(pages, rules=(("com", "/", "block"), ("org", "/", "allow"))).collect()}
        assert [(rows[i].rule, rows[i].verdict, rows[i].confidence) for i in (40, 41, 42)] == [
            (None, "block", 1.0), (None, "allow", 1.0), (None, "allow", None)]


def test_mined_rules_equal_a_listing_of_all_combinations(spark):
    names = "abcdefg"
    labelled = [(set(names), "block")] * 10 + [(set(names) - {x}, "allow") for x in names] * 3
    # "p" and "q" always come together, and "r" nearly always with them.
    labelled += [({"p", "q", "r"}, "block")] * 9 + [({"p", "q"}, "allow"), ({"r", "a"}, "allow"), (set(), "allow")]
    table = spark.createDataFrame([(sorted(tokens), verdict) for tokens, verdict in labelled], "tokens array<string>, verdict string")
    find = best_rule(*mine_rules(table, min_support=0.05, min_confidence=0.75))

    def listed(tokens):
        best = None
        for size in range(1, len(tokens) + 1):
            for some in map(set, combinations(sorted(tokens), size)):
                verdicts = [verdict for other, verdict in labelled if some <= other]
                for verdict in set(verdicts):
                    hits = verdicts.count(verdict)
                    if hits >= 0.05 * len(labelled) and hits >= 0.75 * len(verdicts):
                        best = max(best or (0, 0), (hits / len(verdicts), hits / len(labelled)))
        return best

    for tokens in [names, names[:6], "ab", "p", "q", "qr", "pr", "r", "xyz", "", "apqr", names + "pqr"]:
        rule = find(list(tokens))
        assert (rule and rule[:2]) == (listed(tokens) and pytest.approx(listed(tokens))), tokens
    assert len(find(list(names)).tokens) == 7
    assert mine_rules(table.where("false")) == ([], {})
