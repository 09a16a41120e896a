"""Judge URLs by given host rules, and by association rules mined from the URLs that those decide.

A given rule names a host, with all its subdomains, and the start of a path; the longest one that fits decides.
Its verdicts then serve as labels: frequent-pattern growth finds combinations of URL tokens that go with
one verdict, and the combinations that are frequent and reliable enough judge the remaining URLs. Rules are
found through an index from token to rule, not by trying each rule on each URL.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.session import checkpointed

#: (host, start of the path, verdict)
HOST_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: A mined rule must hold this share of the labelled URLs, and this share of the URLs with its tokens.
MIN_SUPPORT, MIN_CONFIDENCE = 0.005, 0.9
#: Marks the verdict among the tokens of a labelled URL.
VERDICT = "verdict="
#: Token combinations whose verdict one worker process remembers.
REMEMBERED = 100_000
#: Verdict for URLs that no rule fits.
DEFAULT = "allow"


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_query(url: Column) -> Column:
    """What follows the first ``?`` after the host, up to ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)


def host_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = HOST_RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    decided = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        decided = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(decided)
    return decided


class Rule(NamedTuple):
    """URLs with all of ``tokens`` get ``verdict``; ``support`` is the share of the labelled URLs that have both."""

    confidence: float
    support: float
    tokens: tuple[str, ...]
    verdict: str


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """Top-level domain, domain, every other label of the host, every folder, the first one also as such, file
    ending and every word of the query."""
    labels, folders = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda x: x != "")
    named = lambda name, value: F.when(F.length(value) > 0, F.concat(F.lit(name), value))
    each = lambda name, values: F.transform(values, lambda x: named(name, x))
    n = F.size(labels)
    single = F.array(
        named("tld=", F.get(labels, n - 1)),
        named("domain=", F.when(n > 1, F.concat_ws(".", F.get(labels, n - 2), F.get(labels, n - 1)))),
        named("first=", F.get(folders, F.lit(0))),
        named("ending=", F.regexp_extract(path, r"\.([a-z]+)$", 1)))
    return F.array_distinct(F.array_compact(F.concat(
        single, each("label=", F.slice(labels, F.lit(1), n - 1)), each("folder=", folders),
        each("query=", F.split(query, "[&;=+]|%20")))))


def _token_names(labelled: DataFrame, least: float) -> dict[str, str]:
    """One name for all tokens that occur in exactly the same URLs, for tokens in at least ``least`` URLs.

    Their number is bounded by the tokens of a URL over the least support. URLs with equal tokens count as one
    place, and sums of hashes tell the sets of places apart.
    """
    place = lambda salt: F.pmod(F.xxhash64("tokens", F.lit(salt)), F.lit(1 << 31))
    found = (
        labelled.select(F.explode("tokens").alias("token"), place(0).alias("a"), place(1).alias("b"))
        .groupBy("token").agg(F.count("*").alias("urls"), F.sum("a").alias("a"), F.sum("b").alias("b")).where(F.col("urls") >= least))
    groups = found.groupBy("urls", "a", "b").agg(F.sort_array(F.collect_list("token")).alias("tokens")).collect()
    return {token: group["tokens"][0] for group in groups for token in group["tokens"]}


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> tuple[list[Rule], dict[str, str]]:
    """Rules of any length from rows of ``tokens`` and ``verdict``, and the name of each token in them.

    Tokens that always occur together share a name, since any of them says the same; otherwise each such group
    would double the number of combinations with every token. A rule is left out if it has the verdict of one
    with a token less and is no more reliable.
    """
    total = labelled.count()
    if not total:
        return [], {}
    names = _token_names(labelled, min_support * total)

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [[*{names[t] for t in tokens if t in names}, VERDICT + verdict]
                     for tokens, verdict in zip(batch.column("tokens").to_pylist(), batch.column("verdict").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(known, pa.list_(pa.string()))], ["items"])

    items = checkpointed(labelled.select("tokens", "verdict").mapInArrow(renamed, "items array<string>"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = checkpointed(
        model.associationRules.where(F.col("consequent")[0].startswith(VERDICT))
        .select(F.sort_array("antecedent").alias("tokens"), F.col("consequent")[0].alias("verdict"), "confidence", "support"))
    shorter = rules.select(F.col("tokens").alias("fewer"), F.col("verdict").alias("same"), F.col("confidence").alias("reached"))
    needless = (
        rules.select("*", F.explode("tokens").alias("token"))
        .join(shorter, (F.array_remove("tokens", F.col("token")) == F.col("fewer")) & (F.col("verdict") == F.col("same"))
              & (F.col("reached") >= F.col("confidence"))))
    kept = rules.join(needless.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")
    return [Rule(r["confidence"], r["support"], tuple(r["tokens"]), r["verdict"].removeprefix(VERDICT)) for r in kept.collect()], names


def best_rule(rules: list[Rule], names: dict[str, str]) -> Callable[[list[str]], Rule | None]:
    """Finds the most reliable rule, then the best supported one, whose tokens are all among those of a URL."""
    ordered = sorted(rules, key=lambda r: (-r.confidence, -r.support, -len(r.tokens), r.tokens))
    index = defaultdict(list)
    for place, rule in enumerate(ordered):
        index[rule.tokens[0]].append((place, frozenset(rule.tokens)))
    used = frozenset(token for rule in rules for token in rule.tokens)

    @lru_cache(REMEMBERED)
    def find(tokens: frozenset[str]) -> Rule | None:
        fitting = (next((place for place, needed in index.get(token, ()) if needed <= tokens), None) for token in tokens)
        place = min((place for place in fitting if place is not None), default=None)
        return None if place is None else ordered[place]

    return lambda tokens: find(used.intersection(names[t] for t in tokens if t in names))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[tuple[str, str, str], ...] = HOST_RULES) -> DataFrame:
    """One row per input row: the id, ``host``, ``path``, ``rule`` (the given rule that fits, or null), ``verdict``
    and ``confidence`` (1 for given rules, that of the mined rule, or null if none fits).

    A null URL, or one without ``://``, has an empty host and path and gets the default verdict. Repeated
    rows are each judged. Other columns are ignored. An empty table gives an empty result.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), url_query(url).alias("query"))
    parts = parts.select("id", "host", "path", host_rule(F.col("host"), F.col("path"), rules).alias("given"),
                         url_tokens(F.col("host"), F.col("path"), F.col("query")).alias("tokens"))
    mined, names = mine_rules(parts.where("given is not null").select("tokens", F.col("given.verdict").alias("verdict")))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = best_rule(mined, names)
        for batch in batches:
            best = [None if tokens is None else find(tokens) for tokens in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([r and r.verdict for r in best], pa.string()), pa.array([r and r.confidence for r in best], pa.float64())],
                ["id", "host", "path", "given", "verdict", "confidence"])

    # Only URLs that no given rule decides need their tokens.
    open_urls = parts.withColumn("tokens", F.when(F.col("given").isNull(), F.col("tokens")))
    kind = parts.schema["id"].dataType.simpleString()
    found = open_urls.mapInArrow(
        judged, f"id {kind}, host string, path string, given struct<rule:string,verdict:string>, verdict string, confidence double")
    return found.select(
        F.col("id").alias(id_col), "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "verdict", F.lit(DEFAULT)).alias("verdict"),
        F.when(F.col("given").isNotNull(), 1.0).otherwise(F.col("confidence")).alias("confidence"))
