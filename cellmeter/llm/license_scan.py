"""License scan: which license notices a document holds, and where.

Every window of ``GRAM`` consecutive words of every document is joined with the
windows of the known phrases. A hit at document word ``p`` and phrase word ``q``
votes for the diagonal ``p - q``: an exact copy puts all its votes on one
diagonal, and a copy with a word added or missing moves to a neighbouring one.
Neighbouring diagonals are merged, and a merged span counts if it covers enough
of the phrase and is not much longer than it.

Hits are confirmed word for word as they are joined, so hashes decide nothing.
Phrases are broadcast, texts are not shuffled, and votes are summed per document
and diagonal before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.text import (END_OF_DOCUMENT, NOT_ALPHANUMERIC, hashed, let, lower_ascii, small, window_hashes,
                                words)

GRAM = 3
#: Share of a notice's windows that a span must hold.
MIN_COVERAGE = 0.7
#: Words by which neighbouring diagonals of one notice may differ.
MAX_SHIFT = 4

#: Phrases that must stand word for word.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}

#: Notices that may be worded slightly differently.
NOTICES = {
    "gpl-3": ["this work is licensed under the gnu general public license version 3",
              "this program is free software you can redistribute it and or modify it under the terms of the gnu "
              "general public license as published by the free software foundation"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"],
    "apache-2": ["you may not use this file except in compliance with the license you may obtain a copy of the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "cc-by": ["this work is licensed under a creative commons attribution 4 0 international license"],
}


def phrase_table(spark: SparkSession, phrases: dict[str, list[str]], exact: bool) -> DataFrame:
    """``(phrase, label, exact, words)``, one row per phrase."""
    rows = [(text, label, exact, text.split(" ")) for label, texts in phrases.items() for text in texts]
    return spark.createDataFrame(rows, "phrase string, label string, exact boolean, words array<string>")


def known_phrases(spark: SparkSession) -> DataFrame:
    return phrase_table(spark, PHRASES, True).unionByName(phrase_table(spark, NOTICES, False))


def _grams(w: Column) -> Column:
    return let(w, lambda x: window_hashes(hashed(x), GRAM))


def _spans(diagonals: Column, size: Column) -> Column:
    """Merges a phrase's sorted diagonals into spans ``(start, last, votes)``.

    A diagonal joins the previous span if it is at most ``MAX_SHIFT`` off and
    its words lie within one phrase length of the span's start.
    """
    def merge(spans: Column, d: Column) -> Column:
        top = F.element_at(spans, -1)
        near = ((F.size(spans) > 0) & (d["diagonal"] - F.get(spans, F.size(spans) - 1)["diagonal"] <= MAX_SHIFT)
                & (d["last"] - F.get(spans, F.size(spans) - 1)["start"] <= size + MAX_SHIFT))
        one = F.struct(d["diagonal"].alias("diagonal"), d["start"].alias("start"), d["last"].alias("last"),
                       d["votes"].alias("votes"))
        joined = F.struct(d["diagonal"].alias("diagonal"), F.least(top["start"], d["start"]).alias("start"),
                          F.greatest(top["last"], d["last"]).alias("last"), (top["votes"] + d["votes"]).alias("votes"))
        return F.when(near, F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(spans, F.array(one)))

    none = F.array().cast("array<struct<diagonal:int,start:int,last:int,votes:bigint>>")
    return F.aggregate(diagonals, none, lambda spans, d: merge(spans, d))


def scan_licenses(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, places``.

    ``places`` is a sorted list of ``(start, last, label, exact, score)``: the first
    and last word of a phrase or notice, counted from 0, and the share of its
    windows found there (1 for exact phrases). Null and empty texts have no words
    and no places; rows that share a ``doc_id`` count as one document. Letter
    case A to Z and punctuation do not matter.
    """
    w, p = F.col("w"), F.col("words")
    grams = (phrases.select("*", _grams(p).alias("grams"))
             .select("phrase", "label", "exact", "words", F.size("grams").alias("size"),
                     F.posexplode_outer("grams").alias("place", "gram"))
             .select("phrase", "label", "exact", "size", "place", "gram",
                     F.slice("words", F.col("place") + 1, GRAM).alias("words")))
    end = docs.sparkSession.range(1).select(F.lit(END_OF_DOCUMENT).cast("long").alias("gram"))
    texts = (docs.select("doc_id", words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC).alias("w"))
             .select("doc_id", "w", F.concat(_grams(w), F.array(F.lit(END_OF_DOCUMENT).cast("long"))).alias("grams"))
             .select("doc_id", "w", F.posexplode_outer("grams").alias("at", "gram")))
    votes = (texts.join(small(grams.unionByName(end, allowMissingColumns=True)), "gram")
             .where(p.isNull() | (F.slice(w, F.col("at") + 1, GRAM) == p))
             .groupBy("doc_id", "phrase", "label", "exact", "size", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.size(F.collect_set("at")).cast("long").alias("votes"), F.min("at").alias("start"), (F.max("at") + GRAM - 1).alias("last"),
                  F.max(F.when(p.isNull(), F.size(w))).cast("long").alias("n_words")))
    spans = (votes.groupBy("doc_id", "phrase", "label", "exact", "size")
             .agg(F.max("n_words").alias("n_words"),
                  F.sort_array(F.collect_list(F.struct("diagonal", "start", "last", "votes"))).alias("diagonals")))
    size = F.col("size")
    kept = F.when(F.col("exact"), F.filter("diagonals", lambda d: d["votes"] == size)).otherwise(
        F.filter(_spans(F.col("diagonals"), size + GRAM), lambda d: d["votes"] >= MIN_COVERAGE * size))
    places = F.transform(kept, lambda d: F.struct(
        d["start"].alias("start"), d["last"].alias("last"), F.col("label"), F.col("exact"),
        F.least(d["votes"] / size, F.lit(1.0)).alias("score")))
    return (spans.select("doc_id", "n_words", F.when(F.col("phrase").isNotNull(), places).alias("places"))
            .groupBy("doc_id").agg(F.max("n_words").alias("n_words"),
                                   F.sort_array(F.flatten(F.collect_list("places"))).alias("places")))
