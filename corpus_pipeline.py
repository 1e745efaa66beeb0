"""From raw documents to token ids: the corpus stages in order, each written before the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.intermediate import stored
from tidewater.llm.language_id import UNKNOWN, filters_of_documents, predict_languages
from tidewater.llm.line_dedup import drop_repeated_lines, return_lost_lines
from tidewater.llm.mixing import take_mixture
from tidewater.llm.near_duplicates import link_near_duplicates
from tidewater.llm.sentence_pieces import encode, read_model
from tidewater.sources.tables import read_table

# Below this share of known n-grams a text is in none of the corpus's languages.
MIN_LANGUAGE_SCORE = 0.3


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """``doc_id, text``, the columns ``needed``, and all others in ``row``, where no column that an operator adds can clash with them."""
    own = ["doc_id", "text", *needed]
    return docs.select(*own, F.struct(*(c for c in docs.columns if c not in own)).alias("row"))


def unpacked(rows: DataFrame, columns: list[str], like: DataFrame) -> DataFrame:
    """``columns`` back from packed rows; ``n_chars`` is the size that the text has now."""
    size = F.char_length("text").cast(like.schema["n_chars"].dataType)
    found = {c: F.col(c) for c in rows.columns if c in ("doc_id", "text", "source")} | {"n_chars": size}
    return rows.select(*(found[c] if c in found else F.col("row")[c] for c in columns)).toDF(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or in no language that the corpus's labels name."""
    judged = predict_languages(packed(docs), filters_of_documents(docs))
    known = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return unpacked(known, docs.columns, docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that three or more documents share from all but one of them, and note them in one more column at the end."""
    kept = drop_repeated_lines(packed(docs))
    note = "_removed"
    while note in docs.columns:
        note += "_"
    row = F.struct(F.col("row.*"), F.col("_removed").alias(note))
    return unpacked(kept.withColumn("row", row), [*docs.columns, note], docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of near duplicates.

    Shared lines stay in the document with the largest id too, so most of them are kept
    with it. Those that only a dropped document held go back to one that lost them; the
    last column has them, and ends here.
    """
    *columns, note = docs.columns
    linked = link_near_duplicates(docs)
    last = stored(linked.groupBy("component_id").agg(F.max("doc_id").alias("last")).select("last").distinct(), "last-of-groups")
    judged = packed(docs, note).withColumnRenamed(note, "_removed").join(last, F.col("doc_id") == F.col("last"), "left")
    stays = F.col("last").isNotNull() | F.col("doc_id").isNull()
    kept, gone = judged.where(stays).drop("last"), judged.where(~stays).select("text")
    return unpacked(return_lost_lines(kept, gone), columns, docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources 3:1:2 into 150% of the words that are left."""
    mixed = take_mixture(packed(docs, "source"), weights=[3, 1, 2], share=1.5)
    return unpacked(mixed, docs.columns, docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document."""
    return encode(docs, read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("mixing", mixed_sources),
    ("sentence_pieces", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a lake; returns the last stage's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
