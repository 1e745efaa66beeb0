"""Removal of lines that many documents share.

Lines travel as hashes. They are range-partitioned by hash and sorted by document and
position, so that one pass over each partition sees the documents of a line in order. A
line that fills much of the corpus is cut into slices first, whose results are combined.
What returns to a document is a bitmap of the lines to drop, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.intermediate import stored
from tidewater.llm.texts import SPACES, lower_ascii, text_or_empty
from tidewater.sources.tables import read_table

SLICES = 64
WORD_BITS = 64


def _lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n")


def _key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def dropped_line_bitmaps(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``id, version, dropped`` for documents ``(id, version, text)`` that lose lines.

    ``dropped`` is a sparse bitmap: for each run of 64 lines that loses any, its number
    and 64 bits.
    """
    hashed = (
        docs.select("id", "version", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select("id", "version", "pos", _key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "version", "pos", *_hashes(F.col("key")))
        .withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(SLICES)))
    )
    lines = stored(hashed, "line-hashes")
    keys = lines.repartitionByRange("h1", "slice")
    in_order = Window.partitionBy("h1", "h2", "slice").orderBy(F.desc_nulls_last("id"), "pos")
    first_of_doc = F.row_number().over(in_order).eqNullSafe(1) | ~F.col("id").eqNullSafe(F.lag("id").over(in_order))
    holders = (
        keys.select("h1", "h2", "slice", "id", first_of_doc.cast("int").alias("first"))
        .groupBy("h1", "h2", "slice")
        .agg(F.sum("first").alias("docs"), F.max("id").alias("last"))
    )
    # Every slice of a line learns the line's totals; there are at most ``SLICES`` of them.
    of_line = Window.partitionBy("h1", "h2")
    totals = [F.sum("docs").over(of_line).alias("docs"), F.max("last").over(of_line).alias("last")]
    holders = holders.select("h1", "h2", "slice", *totals).where(F.col("docs") >= min_docs)
    return (
        lines.join(holders, ["h1", "h2", "slice"])
        .where(~F.col("id").eqNullSafe(F.col("last")))
        .repartition("id", "version")
        .groupBy("id", "version", F.expr(f"pos div {WORD_BITS}").cast("int").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_BITS})")).alias("bits"))
        .groupBy("id", "version")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All rows and columns of ``docs`` with the repeated lines removed from the text, plus ``_n_lines``, ``_n_dropped``, ``_removed``.

    A line's key is the line stripped of white space and with A-Z lower-cased. Keys of at
    least ``min_chars`` characters in at least ``min_docs`` documents keep their lines only
    in the document with the largest id. A null text becomes empty: one empty line. Rows
    without an id count as one document below all others. Rows that repeat an id are the
    same document, each with its own text. ``_removed`` has what ``return_lost_lines``
    needs, and is null where no line was removed.
    """
    text = text_or_empty(F.col(text_col))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    marks = dropped_line_bitmaps(rows.select("id", "version", "text"), min_chars, min_docs).select(
        F.col("id").alias("mark_id"), F.col("version").alias("mark_version"), "dropped"
    )
    same = F.col("id").eqNullSafe(F.col("mark_id")) & (F.col("version") == F.col("mark_version"))
    bit = lambda pos: F.coalesce(F.getbit(F.col("dropped")[(pos / WORD_BITS).cast("int")], pos % WORD_BITS), F.lit(0))
    kept = F.filter(_lines(F.col("text")), lambda line, pos: bit(pos) == 0)
    numbered = F.transform(_lines(F.col("text")), lambda line, pos: F.struct(pos.alias("pos"), line.alias("line")))
    removed = F.struct(
        F.col("version"), F.size(_lines(F.col("text"))).alias("n_lines"), F.filter(numbered, lambda x: bit(x["pos"]) == 1).alias("lines")
    )
    joined = rows.join(marks, same, "left").select(
        "row",
        F.size(_lines(F.col("text"))).cast("bigint").alias("_n_lines"),
        F.coalesce(
            F.aggregate(F.map_values("dropped"), F.lit(0), lambda n, bits: n + F.bit_count(bits)), F.lit(0)
        ).cast("bigint").alias("_n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept"),
        F.when(F.col("dropped").isNotNull(), removed).alias("_removed"),
    )
    columns = [F.col("kept").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.select(*columns, "_n_lines", "_n_dropped", "_removed")


def return_lost_lines(
    docs: DataFrame, gone: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str = "_removed"
) -> DataFrame:
    """All rows and columns of ``docs``, with the lines back that were kept only in documents now ``gone``.

    Both are rows of one result of ``drop_repeated_lines``. A line returns to its old place
    in the document with the largest id of those in ``docs`` that lost it.
    """
    held = gone.select(F.explode(_lines(F.col(text_col))).alias("line")).select(*_hashes(_key(F.col("line")))).distinct()
    removed = docs.select(F.col(id_col).alias("id"), F.col(removed_col)["version"].alias("version"), F.explode(F.col(removed_col)["lines"]).alias("own"))
    removed = removed.select("id", "version", "own", *_hashes(_key(F.col("own")["line"])))
    # A removed line stands in one document only; if that is gone, the line is lost.
    lost = removed.groupBy("h1", "h2").agg(F.max("id").alias("last")).join(held, ["h1", "h2"], "left_semi")
    lost = lost.select(F.col("h1").alias("lost1"), F.col("h2").alias("lost2"), "last")
    returned = (
        removed.join(lost, (F.col("h1") == F.col("lost1")) & (F.col("h2") == F.col("lost2")) & F.col("id").eqNullSafe(F.col("last")))
        .groupBy(F.col("id").alias("to_id"), F.col("version").alias("to_version"))
        .agg(F.collect_set("own").alias("returned"))
    )
    lines, count = F.col(removed_col)["lines"], F.col(removed_col)["n_lines"]
    places = F.array_except(F.sequence(F.lit(0), count - 1), lines["pos"])
    # A text that lost all its lines is empty, and would count as one empty line.
    stayed = F.slice(_lines(F.col(text_col)), F.lit(1), count - F.size(lines))
    stayed = F.zip_with(places, stayed, lambda pos, line: F.struct(pos.alias("pos"), line.alias("line")))
    whole = F.array_join(F.sort_array(F.concat(stayed, "returned"))["line"], "\n")
    same = F.col(id_col).eqNullSafe(F.col("to_id")) & (F.col(removed_col)["version"] == F.col("to_version"))
    text = F.when(F.col("returned").isNull(), F.col(text_col)).otherwise(whole)
    return docs.join(returned, same, "left").select(*(text.alias(c) if c == text_col else F.col(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines lost by every document, and the digest of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id",
        F.col("_n_lines").alias("n_lines"),
        F.col("_n_dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
