"""Find licence phrases and notices in documents by diagonal voting.

Every pair of neighbouring words in a document is hashed and joined to the places where a known
template has the same pair. Pairs that belong to one occurrence share their diagonal, the document
position less the template position. Votes are counted per diagonal, neighbouring diagonals are merged
so that a notice with a few words inserted or left out stays one span, and each span is kept only if it
covers enough of its template.

The templates are part of the library, so the joined side stays about a thousand rows at any corpus size.
Only matching pairs, and one row per document, are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.license_texts import LICENSE_TEXTS
from cohortflow.llm.text import LETTER_WORD, ascii_lower, bound, shifted_hashes, words


@dataclass(frozen=True)
class Template:
    """A text to look for. ``share`` is the part of its word pairs that a span must hold."""

    label: str
    text: str
    share: float = 0.65
    phrase: bool = False


#: Short phrases that count wherever their words stand next to each other.
PHRASES = (
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
)

#: Whole licence texts, and short notices that stand for them. They may differ by a few words. A mere mention of a
#: licence's name is too small a part of a notice.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", 0.8),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("cc-by-nc", "Licensed under CC BY-NC", 1.0),
    Template("cc-by-sa", "Licensed under CC BY-SA", 1.0),
    Template("cc0", "To the extent possible under law, the author has waived all copyright"),
    Template("gpl-notice", "This work is licensed under the GNU General Public License, version 3"),
    Template("mit", "Released under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                    "and associated documentation files", 0.8),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *[Template(label, text) for label, text in LICENSE_TEXTS],
)

#: Pairs of two such words are too common to vote for a notice.
COMMON = ("a", "and", "any", "are", "as", "be", "by", "for", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "with", "you")

#: Diagonals at most this far apart belong to one span.
MERGE_GAP = 3


def _pairs(column: str):
    """Hashes of neighbouring words, with the number of words."""
    return bound(words(ascii_lower(F.col(column)), LETTER_WORD),
                 lambda w: F.struct(F.size(w).alias("n"), shifted_hashes(w, 1).alias("pairs")))


def _template_pairs(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(t.text).alias("text"), F.lit(t.phrase).alias("phrase"))
                     for i, t in enumerate(templates)])
    listed = spark.range(1).select(F.inline(rows))
    tokens = words(ascii_lower(F.col("text")), LETTER_WORD)
    common = F.array(*[F.lit(w) for w in COMMON])
    dull = bound(tokens, lambda w: F.zip_with(
        w, F.slice(w, 2, F.size(w) - 1),
        lambda a, b: F.coalesce(F.array_contains(common, a) & F.array_contains(common, b), F.lit(True))))
    return (
        listed.select("template", "phrase", dull.alias("dull"), _pairs("text").pairs.alias("pairs"))
        .select("template", "phrase", "dull", F.posexplode("pairs").alias("template_pos", "pair"))
        # The first and last pair always vote, as they tell where a span starts and ends.
        .where(F.col("phrase") | ~F.get("dull", F.col("template_pos")) | (F.col("template_pos") == 0) | (F.col("template_pos") == F.size("dull") - 2))
        .select("template", "template_pos", "pair")
    )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licence phrases and notices per document.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of a phrase, from 0, or null),
    ``base_labels``, ``labels`` (phrases and notices), both distinct, sorted and comma-joined,
    ``score``, the largest share of a template that the document covers, and ``spans``: every place found, in order,
    with its ``start`` and ``end`` (numbers of its first word and of the word after its last), ``label`` and ``covers``,
    the share of the template it holds.

    A null or empty text has no words, no spans, empty labels and score 0. Rows equal in id and text give equal
    rows, one for each. Other columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    templates = (*phrases, *notices)
    spark = docs.sparkSession
    known = _template_pairs(spark, templates)
    per_template = known.groupBy("template").agg(F.count("*").alias("n_pairs"))
    about = F.create_map(*[x for i, t in enumerate(templates) for x in (F.lit(i), F.struct(
        F.lit(t.label).alias("label"), F.lit(t.phrase).alias("phrase"), F.lit(float(t.share)).alias("share")))])

    # One marker pair per document joins the marker row, so documents without any match keep a row.
    marker = F.lit(0).cast("long")
    document = ["id", "text_hash", "n_words"]
    scanned = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
                          _pairs(text_col).alias("found"))
    pairs = scanned.select("id", "text_hash", F.col("found.n").alias("n_words"),
                           F.posexplode(F.concat("found.pairs", F.array(marker))).alias("pos", "pair"))
    sought = known.unionByName(spark.range(1).select(F.lit(-1).alias("template"), F.lit(0).alias("template_pos"), marker.alias("pair")))
    votes = pairs.join(F.broadcast(sought), "pair")

    diagonals = (
        votes.withColumn("diagonal", F.when(F.col("template") >= 0, F.col("pos") - F.col("template_pos")).otherwise(0))
        .groupBy(*document, "template", "diagonal")
        .agg(F.collect_set("template_pos").alias("covered"), F.count("*").alias("rows"),
             F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"))
        .withColumn("about", about[F.col("template")])
    )
    along = Window.partitionBy("id", "text_hash", "template").orderBy("diagonal")
    apart = F.col("about.phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > MERGE_GAP)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*document, "template", "about", "span")
        .agg(F.min("diagonal").alias("start"), F.max("rows").alias("rows"),
             F.min("first_pos").alias("from"), (F.max("last_pos") + 2).alias("to"),
             F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("n_covered"))
        .join(F.broadcast(per_template), "template", "left")
        .withColumn("covers", F.col("n_covered") / F.col("n_pairs"))
    )
    kept = F.col("covers") >= F.col("about.share")
    base = kept & F.col("about.phrase")
    label_list = lambda when: F.array_join(F.sort_array(F.collect_set(F.when(when, F.col("about.label")))), ",")
    return (
        spans.groupBy(*document)
        .agg(F.count(F.when(base, 1)).alias("n_base"),
             F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
             F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
             label_list(base).alias("base_labels"), label_list(kept).alias("labels"),
             F.coalesce(F.max(F.when(kept, F.col("covers"))), F.lit(0.0)).alias("score"),
             F.sort_array(F.collect_list(F.when(kept, F.struct(
                 F.col("from").alias("start"), F.col("to").alias("end"), F.col("about.label").alias("label"), "covers")))).alias("spans"),
             F.max(F.when(F.col("template") < 0, F.col("rows"))).alias("rows"))
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("repeat"))
        .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word",
                "last_word", "base_labels", "labels", "score", "spans")
    )
