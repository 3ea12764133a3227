"""Licence scan with a positional index of rare licence words, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace, documents

#: Words, once ASCII letters are in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever their words stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notice texts by licence, each with the phrase that must be there.
TEMPLATES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files"),
    ("mit", "mit license", "released under the mit license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "redistribute it and or modify it under the terms of the gnu general public license as "
     "published by the free software foundation"),
    ("gpl", "general public license", "licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met"),
    ("isc", "permission to use copy", "permission to use copy modify and or distribute this software for any purpose with or "
     "without fee is hereby granted"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
]
#: Too common to tell one licence from another.
COMMON = {"a", "and", "any", "are", "as", "by", "for", "in", "is", "it", "of", "or", "the", "that", "this", "to", "use", "with"}
#: How many of the rarest words that a file shares with a notice are looked up for that notice.
RAREST = 8
#: Least share of a template's word weight that must stand at matching positions.
LEAST = 0.6


def _vocabulary() -> list[str]:
    phrases = [p for p in PHRASES] + [key for _, key, _ in TEMPLATES]
    return sorted({w for _, _, t in TEMPLATES for w in t.split()} - COMMON | {w for p in phrases for w in p.split()})


def _places(hits: Column, phrase: str) -> Column:
    """Positions at which the words of a phrase stand in a row; ``hits`` holds all of these words in order."""
    words = phrase.split()

    def here(i: Column) -> Column:
        found = F.lit(True)
        for k, w in enumerate(words):
            found = found & (F.get(hits, i + k)["word"] == w) & (F.get(hits, i + k)["at"] == F.get(hits, i)["at"] + k)
        return F.coalesce(found, F.lit(False))

    index = F.when(F.size(hits) > 0, F.sequence(F.lit(0), F.size(hits) - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(F.filter(index, here), lambda i: F.get(hits, i)["at"])


def _strings(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score of every document.

    ``base_labels`` come from phrases, ``labels`` also from notice texts: for every notice whose
    mandatory phrase is in the file, the rarest words that both have (by the number of files that
    have them) are looked up in the postings of the notice, and postings that agree on the
    relative position are counted together.  Each notice has rare words of its own, so a file
    gets the labels of all its notices.  ``score`` is the greatest share of a
    notice found so.  Null and empty texts have no words, no labels and score 0; repeated rows
    must have ids of their own; extra columns are ignored; an empty table gives an empty result.
    """
    space = Workspace(docs.sparkSession, "licences")
    vocabulary = _strings(_vocabulary())
    # Every phrase and every mandatory phrase has one of these words, so other files need no positions.
    telling = _strings(sorted({"license", "permission", "redistribution", "cc", "creative"}))
    worded = docs.select(F.col(id_col).alias("doc_id"),
                         F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
    placed = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                      lambda x: F.array_contains(vocabulary, x["word"]))
    files = space.save(
        worded.select("doc_id", F.size("words").cast("long").alias("n_words"), "words", F.array_intersect("words", vocabulary).alias("own"))
        .select("doc_id", "n_words", "own", F.when(F.arrays_overlap("own", telling), placed).alias("hits")), "files")

    n_files = F.lit(float(max(1, files.count())))
    rarity = files.select(F.explode("own").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("files")).select(
        "word", (F.log(n_files / F.col("files")) + 0.1).alias("idf"))
    rarity = F.broadcast(space.save(rarity, "rarity"))  # at most one row per word of the notices

    marked = files.where(F.size("hits") > 0)
    entries = [F.struct(F.lit(k).alias("notice"), F.lit(label).alias("label"), F.lit(key).alias("key"), F.lit(w).alias("word"), F.lit(at).alias("place"))
               for k, (label, key, text) in enumerate(TEMPLATES) for at, w in enumerate(text.split()) if w not in COMMON]
    postings = docs.sparkSession.range(1).select(F.inline(F.array(*entries))).join(rarity, "word", "left").na.fill(0.1, ["idf"])
    notices = postings.groupBy("notice", "label", "key").agg(
        F.sum("idf").alias("weight"), F.sort_array(F.collect_list(F.struct("idf", "word")), asc=False).alias("own_postings"))
    keys = sorted({key for _, key, _ in TEMPLATES})
    present = marked.select("doc_id", "own", "hits", F.explode(F.filter(F.array(*[F.when(F.size(_places(F.col("hits"), k)) > 0, k) for k in keys]),
                                                                        lambda x: x.isNotNull())).alias("key"))
    shared = F.filter("own_postings", lambda x: F.array_contains("own", x["word"]))
    sought = (present.join(F.broadcast(notices), "key").withColumn("shared", shared)
              .withColumn("rarest", F.slice(F.array_distinct("shared.word"), 1, RAREST)))
    # The share is of the words that were looked up, so that a long notice can be found by its rarest words.
    rare = F.aggregate(F.filter("shared", lambda x: F.array_contains("rarest", x["word"])), F.lit(0.0), lambda total, x: total + x["idf"])
    looked_up = sought.select("doc_id", "notice", "label", F.greatest(rare, F.col("weight") * 0.5).alias("most"),
                              F.explode(F.filter("hits", lambda x: F.array_contains("rarest", x["word"]))).alias("h")).select(
        "doc_id", "notice", "label", "most", "h.at", "h.word")
    aligned = looked_up.join(F.broadcast(postings.select("notice", "word", "place", "idf")), ["notice", "word"]).groupBy(
        "doc_id", "notice", "label", (F.col("at") - F.col("place")).alias("shift")).agg((F.sum("idf") / F.first("most")).alias("share"))
    verified = (aligned.where(F.col("share") >= LEAST).groupBy("doc_id")
                .agg(F.collect_set("label").alias("more"), F.least(F.lit(1.0), F.max("share")).alias("score")))

    starts = {p: _places(F.col("hits"), p) for p in PHRASES}
    based = marked.select("doc_id", F.concat(*starts.values()).alias("starts"),
                          F.filter(F.array(*[F.when(F.size(s) > 0, PHRASES[p]) for p, s in starts.items()]), lambda x: x.isNotNull()).alias("base"))
    none = F.array().cast("array<string>")
    joined = files.select("doc_id", "n_words").join(based, "doc_id", "left").join(verified, "doc_id", "left")
    labels = F.array_union(F.coalesce("base", none), F.coalesce("more", none))
    return joined.select(
        "doc_id", "n_words", F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.coalesce("base", none)), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licences(documents(spark, data_dir))
