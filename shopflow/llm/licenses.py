"""Licence mentions and notices in texts, found by votes for diagonals.

All rolling word pairs of a text are joined to their positions in a few templates. A place in the text minus
the place in the template is a diagonal. A template that stands in the text word for word gets all its pairs on
one diagonal; with words added or left out, on neighbouring ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names of licences, each with the label it gives a text.
NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
# Opening words of well-known licence notices, each with the label it gives a text.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit-notice"),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache-notice"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd-notice"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl-notice"),
)
NEAR = 3  # diagonals apart that still count as one place
COVERED = 0.7  # share of a notice's word pairs that must stand in a place


def word_list(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z as a-z."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def pairs(words: Column) -> Column:
    """The hash of each pair of neighbouring words."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), rest), F.slice(words, F.lit(2), rest), lambda a, b: F.xxhash64(a, b))


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document its words and licence mentions: ``doc_id, n_words, n_base`` (places where a licence is
    named), ``first_word`` and ``last_word`` (where the first and last of them begin, from 0), ``base_labels``
    (of the names), ``labels`` (with those of notices) and ``score``, the best share of a template found in one
    place. Null texts are empty; repeated rows stay."""
    spark = docs.sparkSession
    docs = docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("text_id"))
    rows = [(i, t, label, i < len(NAMES)) for i, (t, label) in enumerate((*NAMES, *NOTICES))]
    templates = spark.createDataFrame(rows, "template int, words string, label string, named boolean")
    templates = templates.withColumn("words", F.split("words", " ")).withColumn("needed", F.size("words") - 1)
    known = templates.select("template", "label", "named", "needed", F.posexplode(pairs(F.col("words"))).alias("at", "pair"))
    rolling = docs.select("doc_id", "text_id", word_list(F.col("text")).alias("words"))
    rolling = rolling.select("doc_id", "text_id", F.posexplode(pairs(F.col("words"))).alias("place", "pair"))
    # The templates are the constants above, so they can always be broadcast.
    votes = rolling.join(F.broadcast(known), "pair").withColumn("diagonal", F.col("place") - F.col("at"))
    document = ["doc_id", "text_id"]
    # Copies of a row vote together, so that each place of the template counts once.
    diagonals = votes.groupBy(*document, "template", "label", "named", "needed", "diagonal").agg(F.collect_set("at").alias("hit"))
    exact = diagonals.where("named AND size(hit) = needed").withColumn("share", F.lit(1.0))
    near = Window.partitionBy(*document, "template").orderBy("diagonal")
    begins = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(near) > NEAR).cast("int"), F.lit(0))
    places = diagonals.where("NOT named").withColumn("begins", begins).withColumn("place", F.sum("begins").over(near))
    spans = places.groupBy(*document, "template", "label", "named", "needed", "place").agg(
        F.min("diagonal").alias("diagonal"), F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit")
    ).drop("place").withColumn("share", F.size("hit") / F.col("needed"))
    named = F.when(F.col("named"), F.col("diagonal"))
    label = F.when(F.col("named") | (F.col("share") >= COVERED), F.col("label"))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = exact.unionByName(spans).groupBy(*document).agg(
        F.count(named).alias("n_base"), F.min(named).cast("long").alias("first_word"), F.max(named).cast("long").alias("last_word"),
        joined(F.when(F.col("named"), F.col("label"))).alias("base_labels"), joined(label).alias("labels"), F.max("share").alias("score"),
    )
    sizes = docs.select("doc_id", "text_id", F.size(word_list(F.col("text"))).cast("long").alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_id") == F.col("f.text_id"))
    return sizes.join(found.alias("f"), same, "left").select(
        "d.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
