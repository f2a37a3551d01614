"""Licences named in text, by a positional index of rare words.

The index holds, for each word of the licence templates, the templates and positions at which it
stands.  Where a template's key phrase is in a file word for word, the file is looked up by the
rarest of that template's words that it holds, as counted over all files.  If enough of them stand
as far from each other as in the template, the file has that licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.llm.tables import stored
from sensor_warehouse.sources.tables import read_table



def _gnu_headers(label: str, name: str, version: str) -> list[tuple[str, str, str]]:
    """Headers of source files under a GNU licence, with and without the choice of later versions."""
    begin, by = "you can redistribute it and or modify it under the terms of the", "as published by the free software foundation"
    return [(label, f"{begin} {name} {by} {which} {version} of the license", f"{name} {by} {which} {version} of the license")
            for which in ("either version", "version")]


#: Label, notice and key phrase of each licence, in lower-case words.
TEMPLATES = (
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction", "to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "for any purpose with or without fee is hereby granted"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    *_gnu_headers("gpl-2", "gnu general public license", "2"),
    *_gnu_headers("gpl-3", "gnu general public license", "3"),
    *_gnu_headers("lgpl-2", "gnu library general public license", "2"),
    *_gnu_headers("lgpl-2.1", "gnu lesser general public license", "2 1"),
    *_gnu_headers("lgpl-3", "gnu lesser general public license", "3"),
    *_gnu_headers("agpl-3", "gnu affero general public license", "3"),
    ("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", "gnu lesser general public license version 2 1"),
    *(("cc-by", f"licensed under cc by {version}", f"cc by {version}") for version in ("1 0", "2 0", "2 5", "3 0")),
    *(("cc-by", f"licensed under a creative commons attribution {version}", f"creative commons attribution {version}")
      for version in ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike", "creative commons attribution sharealike"),
    ("cc-by-sa", "licensed under a creative commons attribution share alike", "creative commons attribution share alike"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    ("cc-by-nc", "licensed under a creative commons attribution non commercial", "creative commons attribution non commercial"),
)
#: Phrases that name a licence by themselves, and their labels.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
#: Rarest words of a template that a file is looked up by, and the share that must agree on a position.
LOOKED_UP, AGREED = 6, 0.5
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
VOCABULARY = sorted({word for _, notice, _ in TEMPLATES for word in notice.split()})
#: Every key phrase and every phrase of PHRASES has one of these words.
MARKERS = ("license", "cc", "software", "redistribution", "fee", "commons")


def words_of(text: Column) -> Column:
    """Words of lower-cased text: runs of letters, digits and characters beyond ASCII."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD, -1), lambda w: w != "")


def word_rarity(docs: DataFrame) -> dict[str, int]:
    """In how many documents each word of the index stands; at most one entry for each."""
    held = F.array_intersect(F.split(F.lower("text"), _NOT_WORD, -1), F.array(*map(F.lit, VOCABULARY)))
    return {r["word"]: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}


def _phrase_places(line: Column, phrase: str) -> Column:
    """Number of places and first and last word of a phrase in ``line``, words set off by blanks."""
    gaps = F.split(line, f"(?<= ){re.escape(phrase)}(?= )".replace("\\ ", " "), -1)

    def blanks(part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    last = blanks(line) - blanks(F.element_at(gaps, -1)) - len(phrase.split())
    return F.struct((F.size(gaps) - 1).cast("long").alias("n"), (blanks(gaps[0]) - 1).cast("long").alias("first"), last.cast("long").alias("last"))


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence labels of every document of ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases in PHRASES), ``first_word``
    and ``last_word`` (of those places, else null), ``base_labels``, ``labels`` (with those that
    the index finds) and ``score``, the share of looked-up words that agree on the best template.
    A phrase alone scores 1.  Null and empty texts have no words.  Rows that share a ``doc_id``
    share what the index finds.
    """
    seen = word_rarity(docs)
    rarity = F.create_map(*[F.lit(x) for w in VOCABULARY for x in (w, seen.get(w, 0))])
    spread = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    marked = F.arrays_overlap("words", F.array(*map(F.lit, MARKERS)))
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    no_places = F.struct(*[F.lit(None).cast("long").alias(c) for c in ("n", "first", "last")])
    places = F.array(*[F.when(F.contains("line", F.lit(f" {p} ")), _phrase_places(F.col("line"), p)).otherwise(no_places)
                       for p, _ in PHRASES])
    keyed = F.array_compact(F.array(*[F.when(F.contains("line", F.lit(f" {key} ")), i) for i, (_, _, key) in enumerate(TEMPLATES)]))
    notices = F.array(*[F.array(*map(F.lit, sorted(set(notice.split())))) for _, notice, _ in TEMPLATES])

    def rarest(template: Column) -> Column:
        held = F.array_intersect(F.element_at(notices, template + 1), F.col("words"))
        return F.slice(F.array_sort(F.transform(held, lambda w: F.struct(F.element_at(rarity, w).alias("n"), w.alias("word")))), 1, LOOKED_UP)["word"]

    asked = F.transform("keyed", lambda i: F.struct(i.alias("template"), rarest(i).alias("words")))
    hits = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(F.flatten("asked.words"), w), F.struct(
        w.alias("word"), i.alias("at")))), lambda hit: hit.isNotNull())
    read = stored(spread.select("doc_id", F.size("words").cast("long").alias("n_words"), "words", F.when(marked, line).alias("line"))
                  .select("doc_id", "n_words", "words", places.alias("places"), keyed.alias("keyed"))
                  .select("doc_id", "n_words", "words", "places", F.when(F.size("keyed") > 0, asked).alias("asked"))
                  .select("doc_id", "n_words", "places", "asked", F.when(F.col("asked").isNotNull(), hits).alias("hits")), "licence-words")
    postings = F.create_map(*[x for w in VOCABULARY for x in (F.lit(w), F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(at).alias("at"))
        for i, (_, notice, _) in enumerate(TEMPLATES) for at, other in enumerate(notice.split()) if other == w]))])
    words = F.get(F.filter("asked", lambda a: a["template"] == F.col("posting.template")), F.lit(0))["words"]
    votes = (read.select("doc_id", "asked", F.explode("hits").alias("hit"))
             .select("doc_id", "asked", "hit", F.explode(F.element_at(postings, F.col("hit.word"))).alias("posting"))
             .select("doc_id", "hit", "posting", words.alias("words")).where(F.array_contains("words", F.col("hit.word")))
             .groupBy("doc_id", "posting.template", (F.col("hit.at") - F.col("posting.at")).alias("shift"))
             .agg((F.size(F.collect_set("hit.word")) / F.max(F.size("words"))).alias("agreed")).where(F.col("agreed") >= AGREED))
    names = F.array(*[F.lit(label) for label, _, _ in TEMPLATES])
    matched = votes.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.element_at(names, F.col("template") + 1)).alias("more"), F.max("agreed").alias("agreed"))
    found = F.filter("places", lambda p: p["n"] > 0)
    base = F.array_compact(F.array(*[F.when(F.col("places")[i]["n"] > 0, label) for i, (_, label) in enumerate(PHRASES)]))
    return read.join(matched, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_words", F.aggregate(found, F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(found["first"]).alias("first_word"), F.array_max(found["last"]).alias("last_word"),
        F.array_sort(base).alias("base_labels"),
        F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce("agreed", F.lit(0.0)))).alias("score"))


def licences(spark, tables: str) -> DataFrame:
    """Licence labels of every document of a table folder, joined to text."""
    found = find_licences(read_table(spark, tables, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
