"""Licence notices in text, through a positional index of their rare words.

The index holds, for each word of a known notice, its positions there.  Of the notices
whose mandatory phrase a file has all words of, the file's highest-IDF words are looked
up.  A word at place p of the file and q of a notice says that the notice starts at
p - q; where two of them agree, the notice is compared word by word, and its mandatory
phrase must stand there unbroken.

All of it runs as DataFrame expressions, each text by itself; only the notices'
own words, whose number is fixed, are counted over the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence ``label``, the words of a notice, and the ``phrase`` among them that must not differ."""

    label: str
    text: str
    phrase: str


#: Short phrases that name a licence by themselves.
PHRASES = [
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
]
#: Notices as their publishers recommend them.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license version", "gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license version", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
#: Words of each notice that are looked up in a file, and the share of its words that must agree.
LOOKED_UP, LEAST_SHARE = 3, 0.6
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; digits and all characters beyond ASCII belong to words."""
    # The Kelvin sign is the one character beyond ASCII whose lower case is an ASCII letter alone.
    folded = F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u00e5")))
    return F.array_remove(F.split(folded, SEPARATORS), "")


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def rarest_first(texts: DataFrame, notices: list[Notice]) -> list[list[str]]:
    """The distinct words of each notice by falling IDF over ``texts`` (column ``words``); ties by word."""
    known = sorted({w for n in notices for w in n.text.split()})
    counts = dict(texts.select(F.explode(F.array_intersect("words", _strings(known))).alias("word")).groupBy("word").count().collect())
    return [sorted(set(n.text.split()), key=lambda w: (counts.get(w, 0), w)) for n in notices]


def license_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: list[Notice] = PHRASES,
                   notices: list[Notice] = NOTICES) -> DataFrame:
    """``doc_id, n_words, places`` per row.

    ``places`` holds ``start`` (word number from 0), ``notice`` (its number in ``phrases + notices``),
    ``label``, ``whole`` (found as one of the ``phrases``) and ``share`` (of the notice's words that
    agree, 1.0 for phrases), by start.  A notice cut off at the start of a text has a negative start.  A null or
    empty text has no words and no places.  Ids may be null or repeat; other columns are ignored.
    """
    every = [*phrases, *notices]
    texts = docs.select(F.col(id_col).alias("doc_id"), words_of(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("words"))
    by_idf = rarest_first(texts, every)
    index = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(w).alias("word"), F.lit(at).alias("at"))
                      for i, n in enumerate(every) for at, w in enumerate(n.text.split())])
    known = F.array(*[F.struct(
        F.lit(i).alias("notice"), F.lit(n.label).alias("label"), F.lit(i < len(phrases)).alias("whole"), _strings(n.text.split()).alias("text"),
        _strings(n.phrase.split()).alias("phrase"), F.lit(n.text[:n.text.index(n.phrase)].count(" ")).alias("phrase_at"), _strings(rare).alias("rare"))
        for i, (n, rare) in enumerate(zip(every, by_idf))])
    none = F.array().cast("array<struct<start:int,notice:int>>")

    # Which notices are possible, and the file's rarest words of each.
    present = F.array_intersect("words", _strings(sorted({w for ws in by_idf for w in ws})))
    possible = F.filter(known, lambda n: F.size(F.array_except(n["phrase"], F.col("present"))) == 0)
    looked_up = F.transform(possible, lambda n: F.struct(n["notice"].alias("notice"), F.slice(
        F.filter(n["rare"], lambda w: F.array_contains("present", w)), 1, LOOKED_UP).alias("words")))
    found = texts.select("*", present.alias("present")).select("doc_id", "words", looked_up.alias("looked_up"))

    # Where the index puts each notice, given those words.
    postings = F.filter(index, lambda p: F.exists("looked_up", lambda n: (n["notice"] == p["notice"]) & F.array_contains(n["words"], p["word"])))
    found = found.select("doc_id", "words", F.when(F.size("looked_up") > 0, postings).alias("postings"))
    spots = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda s: F.exists("postings", lambda p: p["word"] == s["word"]))
    starts = F.flatten(F.transform(spots, lambda s: F.transform(F.filter("postings", lambda p: p["word"] == s["word"]), lambda p: F.struct(
        (s["at"] - p["at"]).alias("start"), p["notice"].alias("notice")))))
    found = found.select("doc_id", "words", F.when(F.col("postings").isNull(), none).otherwise(F.sort_array(starts)).alias("starts"))

    # Two words that agree make a candidate; equal starts are neighbours.
    agreed = F.filter("starts", lambda s, i: (s == F.get("starts", i + 1)) & ~s.eqNullSafe(F.get("starts", i - 1)))
    found = found.select("doc_id", "words", F.when(F.size("starts") > 0, agreed).otherwise(none).alias("agreed"))

    def compared(place: Column) -> Column:
        notice = F.element_at(known, place["notice"] + 1)
        same = F.transform(notice["text"], lambda w, j: w.eqNullSafe(F.get("words", place["start"] + j)))
        return F.struct(place["start"].alias("start"), place["notice"].alias("notice"), notice["label"].alias("label"), notice["whole"].alias("whole"),
                        (F.size(F.filter(same, lambda x: x)) / F.size(same)).alias("share"),
                        F.forall(F.slice(same, notice["phrase_at"] + 1, F.size(notice["phrase"])), lambda x: x).alias("phrase"))

    places = F.filter(F.transform("agreed", compared), lambda p: p["phrase"] & (p["share"] >= LEAST_SHARE))
    return found.select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.transform(places, lambda p: p.dropFields("phrase")).alias("places"))


def summary(found: DataFrame) -> DataFrame:
    """Per row of ``license_places``: how many phrases stand where, all labels, and the best agreement (0.0 without any)."""
    whole = F.filter("places", lambda p: p["whole"])
    starts = F.transform(whole, lambda p: p["start"].cast("bigint"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(whole).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(whole).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
