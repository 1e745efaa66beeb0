"""Finding license texts in documents with an exact set-similarity join.

Every text is cut into overlapping blocks of words, and each block is joined to the
license texts that it holds enough of. A license text may be a phrase, whose words must
all be there and stand in a row, or a notice, of which a share of the words is enough.

The words of the license texts are ordered by their frequency in the whole corpus, rarest
first. A block that holds ``need`` words of a license text must hold one of its rarest
``size - need + 1`` words, so only those are joined. Length and place of the shared word
then tell how many more can follow, before the sets themselves are compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.intermediate import stored
from tidewater.llm.texts import lower_ascii, text_or_empty
from tidewater.sources.tables import read_table

# All ASCII characters but digits and lower-case letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names of licenses, found where their words stand in a row: phrase, label.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]

# Opening words of widely used license notices, found in part as well: notice, label.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
]

FOUND = "array<struct<label:string,phrase:boolean,start:int,containment:double>>"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text_or_empty(text)), SEPARATORS), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


@dataclass
class LicenseText:
    words: list[str]
    label: str
    phrase: bool
    need: int  # so many of its distinct words make a match

    @classmethod
    def read(cls, text: str, label: str, containment: float = 1.0, phrase: bool = False) -> LicenseText:
        words = text.split()
        return cls(words, label, phrase, math.ceil(round(containment * len(set(words)), 9)))

    def rare_words(self, order: list[str]) -> list[Column]:
        """One row per word that a block with enough of this text's words may be found by."""
        tokens = sorted(set(self.words), key=order.index)
        fixed = [_strings(tokens), _strings(self.words), F.lit(self.label), F.lit(self.phrase), F.lit(self.need)]
        names = ["token", "place", "tokens", "words", "label", "phrase", "need"]
        rows = ([F.lit(token), F.lit(place), *fixed] for place, token in enumerate(tokens[: len(tokens) - self.need + 1], 1))
        return [F.struct(*(value.alias(name) for value, name in zip(row, names))) for row in rows]


def matching_blocks(texts: DataFrame, licenses: list[LicenseText], order: list[str], block_words: int) -> DataFrame:
    """``id, version, found`` for texts ``(id, version, words)`` with a block that matches a license text."""
    # A license text that starts in the first ``block_words`` words of a block ends in it.
    longest = max(len(known.words) for known in licenses)
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(block_words))
    blocks = (
        texts.select("id", "version", "words", F.explode(starts).alias("start"))
        .select("id", "version", "start", F.slice("words", F.col("start") + 1, block_words + longest - 1).alias("block"))
        .select("id", "version", "start", "block", F.explode(F.array_distinct("block")).alias("token"))
    )
    # This table has the size of the license texts, whatever the corpus.
    rare = texts.sparkSession.range(1).select(F.inline(F.array(*(row for known in licenses for row in known.rare_words(order)))))
    own = F.array_intersect(_strings(order), "block")  # in the order of frequency
    pairs = blocks.join(F.broadcast(rare), "token").withColumn("own", own)
    can_follow = F.least(F.size("tokens") - F.col("place"), F.size("own") - F.array_position("own", F.col("token")))
    pairs = pairs.where((F.size("own") >= F.col("need")) & (can_follow + 1 >= F.col("need")))
    pairs = pairs.withColumn("shared", F.array_intersect("tokens", "own"))
    # A block meets a license text once for every rare word they share; the rarest counts.
    pairs = pairs.where((F.size("shared") >= F.col("need")) & (F.col("shared")[0] == F.col("token")))
    in_a_row = F.filter(
        F.sequence(F.lit(0), F.least(F.size("block"), F.lit(block_words)) - 1),
        lambda at: F.slice("block", at + 1, F.size("words")) == F.col("words"),
    )
    places = F.when(F.col("phrase"), in_a_row).otherwise(F.array(F.lit(0)))
    match = F.struct("label", "phrase", (F.col("start") + F.col("at")).alias("start"), (F.size("shared") / F.size("tokens")).alias("containment"))
    return (
        pairs.select("*", F.explode(places).alias("at"))
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_set(match)).alias("found"))  # rows that repeat an id and its text count once
    )


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    containment: float = 0.8,
    block_words: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, n_words, found`` for every row: the license texts in it, sorted by label.

    ``found`` lists ``label, phrase, start, containment``. A phrase is listed at each word
    where it starts, counted from 0. A notice is listed at the start of each block that
    holds at least ``containment`` of its distinct words. A-Z count as lower case. Null
    and empty texts have no words. Rows that repeat an id are judged one by one.
    """
    licenses = [LicenseText.read(*named, phrase=True) for named in phrases]
    licenses += [LicenseText.read(*notice, containment) for notice in notices]
    known = sorted({word for text in licenses for word in text.words})
    # A text without enough words of any license has no block with enough either.
    enough = [F.size(F.array_intersect(_strings(text.words), "own")) >= text.need for text in licenses]
    texts = stored(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), words_of(F.col(text_col)).alias("words"))
        .withColumn("own", F.array_intersect("words", _strings(known)))
        .select("id", "version", F.size("words").cast("bigint").alias("n_words"), "own", F.when(reduce(or_, enough), F.col("words")).alias("words")),
        "license-words",
    )
    # One row per word of the license texts.
    counts = dict(texts.select(F.explode("own").alias("word")).groupBy("word").count().collect())
    order = sorted(known, key=lambda word: (counts.get(word, 0), word))
    found = matching_blocks(texts.where("words is not null"), licenses, order, block_words).select(
        F.col("id").alias("found_id"), F.col("version").alias("found_version"), "found"
    )
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    return texts.select("id", "version", "n_words").join(found, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("found", F.array().cast(FOUND)).alias("found")
    )


def licenses_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document names a license, and which licenses it is under."""
    scanned = scan_licenses(read_table(spark, root, "documents"))
    named = F.filter("found", lambda x: x["phrase"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(named).cast("bigint").alias("n_base"),
        F.array_min(F.transform(named, lambda x: x["start"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform(named, lambda x: x["start"])).cast("bigint").alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["containment"])), F.lit(0.0)).alias("score"),
    )
