"""Licence notices in documents, by a positional index of rare licence words.

Every text becomes lower-case words parted by single spaces. A notice whose key
phrase stands in a text is looked up there: its rarest words, by document
frequency over the whole corpus, give the positions where it may start, and at
each of them all its words are compared. A notice counts if enough of its
weight lines up at one position.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidstar.llm.store import settled

#: Phrases whose every place is reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, notice and key phrase of common licences.
NOTICES = (
    ("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("gpl", "licensed under the gnu general public license", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
#: Share of a notice's weight that must line up.
SHARE = 0.5


def _has(phrase: str) -> Column:
    return F.contains(F.concat(F.lit(" "), "body", F.lit(" ")), F.lit(f" {phrase} "))


def _starts(phrase: str) -> Column:
    """Numbers of the words where the phrase starts."""
    first, *rest = phrase.split()
    same = " AND ".join([f"w = '{first}'", *(f"get(words, i + {k}) = '{word}'" for k, word in enumerate(rest, 1))])
    return F.expr(f"array_compact(transform(words, (w, i) -> CASE WHEN {same} THEN i END))")


def _notice_index(scanned: DataFrame) -> Column:
    """All notices with their weighted words, as one array.

    ``rare`` marks the fewest words, rarest first, without which the rest of the notice weighs less than ``SHARE``:
    wherever the notice counts, one of them is in its place.
    """
    places = [(n, label, key, word, i) for n, (label, notice, key) in enumerate(NOTICES) for i, word in enumerate(notice.split())]
    index = scanned.sparkSession.createDataFrame(places, "notice int, label string, key string, word string, place int")
    found = scanned.select(F.explode("licence_words").alias("word")).groupBy("word").agg(F.count("*").alias("n_docs"))
    weight = F.log((scanned.select(F.count("*").alias("n")).scalar() + 1) / (F.coalesce("n_docs", F.lit(0)) + 0.5)) + 0.01
    index = index.join(F.broadcast(found), "word", "left").withColumn("weight", weight)
    whole = Window.partitionBy("notice")  # as many rows as NOTICES has words
    rest = F.sum("weight").over(whole.orderBy("weight", "place").rowsBetween(Window.unboundedPreceding, 0))
    rare = rest >= (SHARE - 1e-9) * F.sum("weight").over(whole)
    notices = index.withColumn("rare", rare).groupBy("notice", "label", "key").agg(
        F.array_sort(F.collect_list(F.struct("place", "word", "weight", "rare"))).alias("places"))
    return notices.agg(F.collect_list(F.struct("label", "key", "places"))).scalar()


def _notices_found() -> Column:
    """Label and best share of every notice of ``index`` that counts in ``words``."""
    starts = ("array_distinct(flatten(transform(filter(n.places, p -> p.rare), p ->"
              " array_compact(transform(words, (w, i) -> CASE WHEN w = p.word THEN i - p.place END)))))")
    lined_up = "aggregate(n.places, 0D, (sum, p) -> sum + CASE WHEN get(words, start + p.place) = p.word THEN p.weight ELSE 0D END)"
    total = "aggregate(n.places, 0D, (sum, p) -> sum + p.weight)"
    share = f"array_max(transform({starts}, start -> {lined_up})) / {total}"
    return F.expr(f"filter(transform(filter(index, n -> array_contains(keys, n.key)), n -> struct(n.label AS label, {share} AS share)), n -> n.share >= {SHARE})")


def scan_licences(docs: DataFrame) -> DataFrame:
    """Words, places of base phrases, labels and score of every document.

    ``n_words`` counts the text's words, ``n_base`` the places of ``PHRASES``, ``first_word`` and ``last_word`` are
    the smallest and largest of them (NULL: none). ``labels`` adds those of the notices found. ``score`` is 1 where a
    base phrase stands, else the best share of a notice, else 0. NULL texts count as empty, repeated rows stay.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    body = F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    keys = sorted({*PHRASES, *(key for _, _, key in NOTICES)})
    known = F.array(*map(F.lit, sorted({word for _, notice, _ in NOTICES for word in notice.split()})))
    found = F.array_compact(F.array(*(F.when(_has(key), F.lit(key)) for key in keys)))
    texts = docs.select("doc_id", body.alias("body"))
    scanned = settled(texts.select("*", F.split("body", " ").alias("words"), found.alias("keys")).select(
        "doc_id", F.when(F.col("body") == "", 0).otherwise(F.size("words")).cast("long").alias("n_words"),
        F.array_intersect("words", known).alias("licence_words"), "keys", F.when(F.size("keys") > 0, F.col("body")).alias("body"),
    ), "licence-words")

    starts = scanned.withColumn("words", F.split("body", " ")).withColumn("index", _notice_index(scanned)).select(
        "doc_id", "n_words", *(F.coalesce(_starts(p), F.array().cast("array<int>")).alias(label) for p, label in PHRASES.items()),
        _notices_found().alias("notices"))
    every = F.concat(*(F.col(f"`{label}`") for label in PHRASES.values()))
    base = F.array_compact(F.array(*(F.when(F.size(f"`{label}`") > 0, F.lit(label)) for label in PHRASES.values())))
    none = F.array().cast("array<string>")
    return starts.select(
        "doc_id", "n_words", F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"), F.array_max(every).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("notices.label", none))), ",").alias("labels"),
        F.when(F.size(every) > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
