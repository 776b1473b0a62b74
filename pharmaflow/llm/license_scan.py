"""License notices in documents, found by voting along diagonals.

Every run of ``WIDTH`` words of a document is looked up among those of the known notices. A hit at word ``d`` of
the document and word ``t`` of a notice votes for the diagonal ``d - t``: the place where the notice would begin.
Neighbouring diagonals are merged, so a word more or less doesn't split a notice, and a place counts if enough
words of the notice are there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharmaflow.llm.common import read

WIDTH = 3
SLACK = 4
LEAST_SHARE = 0.9

#: Label and phrase; only whole phrases count.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
_GNU = "you can redistribute it and or modify it under the terms of the {} as published by the free software foundation"
_CREATIVE_COMMONS = "licensed under a {} 4 0 international license"
#: Label, opening of the notice that the license asks to put into files, and the words in it that name the license.
#: Those words must stand there without others between them: "gnu lesser general public license" isn't the GPL.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction", ""),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", ""),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies", ""),
    ("gpl", _GNU.format("gnu general public license"), "the gnu general public license"),
    ("lgpl", _GNU.format("gnu lesser general public license"), "the gnu lesser general public license"),
    ("agpl", _GNU.format("gnu affero general public license"), "the gnu affero general public license"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    *((f"cc-{label}", _CREATIVE_COMMONS.format(f"creative commons attribution{terms}"),
       f"creative commons attribution{terms} 4 0") for label, terms in (
        ("by", ""), ("by-sa", " sharealike"), ("by-nd", " noderivatives"), ("by-nc", " noncommercial"),
        ("by-nc-sa", " noncommercial sharealike"), ("by-nc-nd", " noncommercial noderivatives"))),
)


def license_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all other than ASCII characters, in lower case."""
    text = F.lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: str) -> Column:
    """All runs of ``WIDTH`` words, as text."""
    spans = F.when(F.size(words) >= WIDTH, F.sequence(F.lit(0), F.size(words) - WIDTH)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(spans, lambda i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(WIDTH)]))


def _templates(spark: SparkSession) -> DataFrame:
    """``gram, words_t, template, label, whole, n_words, t, names, n_names``: a row for each run of words of the fixed notices.

    ``names`` marks the runs within the words that name the license, and ``n_names`` is their number.
    """
    known = [F.struct(F.lit(k).alias("template"), F.lit(label).alias("label"), F.lit(k < len(PHRASES)).alias("whole"),
                      F.split(F.lit(text), " ").alias("words"), F.lit(f" {name} ").alias("name"))
             for k, (label, text, name) in enumerate([*((*phrase, "") for phrase in PHRASES), *NOTICES])]
    rows = spark.range(1).select(F.explode(F.array(*known)).alias("n")).select("n.*")
    return (rows.select("template", "label", "whole", "name", F.size("words").alias("n_words"),
                        F.posexplode(_runs("words")).alias("t", "words_t"))
            .withColumn("names", F.contains("name", F.concat(F.lit(" "), "words_t", F.lit(" "))))
            .withColumn("n_names", F.count_if("names").over(Window.partitionBy("template")).cast("int"))
            .withColumn("gram", F.xxhash64("words_t")).drop("name"))


def find_notices(docs: DataFrame) -> DataFrame:
    """Places of known notices: ``doc_id, text_hash, template, label, whole, start, end, share``.

    ``docs`` needs ``doc_id`` and ``text``; rows that are equal in both give their places once. ``start`` and
    ``end`` count words from 0, ``end`` exclusive. ``share`` is the part of the notice's words found there.
    ``whole`` marks fixed phrases, which are found only if complete.
    """
    templates = F.broadcast(_templates(docs.sparkSession))  # a few hundred rows, fixed by the notices above
    runs = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), license_words(F.col("text")).alias("words"))
            .select("doc_id", "text_hash", F.posexplode(_runs("words")).alias("d", "words_d"))
            .withColumn("gram", F.xxhash64("words_d")))
    votes = (runs.join(templates, "gram").where("words_d = words_t")
             .withColumn("diagonal", F.col("d") - F.col("t"))
             .groupBy("doc_id", "text_hash", "template", "label", "whole", "n_words", "n_names", "diagonal")
             .agg(F.collect_set("t").alias("hits"), F.collect_set(F.when(F.col("names"), F.col("t"))).alias("named")))
    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal", 1, -10 ** 9).over(along) > SLACK)
    places = (votes.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(along))
              .groupBy("doc_id", "text_hash", "template", "label", "whole", "n_words", "n_names", "place")
              .agg(F.min(F.col("diagonal") + F.array_min("hits")).alias("start"),
                   F.max(F.col("diagonal") + F.array_max("hits") + WIDTH).alias("end"),
                   F.flatten(F.collect_list("hits")).alias("hits"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("named")))).alias("named")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("hits", lambda t: F.sequence(t, t + WIDTH - 1)))))
    return (places.withColumn("share", covered / F.col("n_words"))
            .where(F.when(F.col("whole"), F.col("share") == 1).otherwise(
                (F.col("share") >= LEAST_SHARE) & (F.col("named") == F.col("n_names"))))
            .select("doc_id", "text_hash", "template", "label", "whole", "start", "end", "share"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document, with the places of the fixed phrases."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    phrase = F.col("whole")
    found = find_notices(docs).groupBy("doc_id", "text_hash").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    every = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.size(license_words(F.col("text"))).cast("long").alias("n_words"))
    return (every.alias("d").join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id"))
                                  & (F.col("d.text_hash") == F.col("f.text_hash")), "left")
            .select("d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
