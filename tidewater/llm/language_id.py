"""Language identification with n-gram filters whose cells are language bitmasks.

One Bloom filter per language, stored bit-sliced: cell ``i`` of the shared table has bit
``L`` set if cell ``i`` of language L's filter is. Combining an n-gram's cells with AND
gives all languages that may contain it at once, 64 to a table. A text's count per language
is corrected for the filter's false positives, and the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidewater.llm.intermediate import small_table
from tidewater.sources.tables import read_table

UNKNOWN = "und"
# The model is fitted on about so many labelled documents per language, whatever the corpus.
TRAINING_DOCS = 4000
# N-grams kept per language, the most frequent first. More than a language has change nothing.
MODEL_GRAMS = 30_000
CELLS = 1 << 19
HASHES = 3
WORD_BITS = 64
# An n-gram belongs to every language in which it is at least this often as frequent as
# where it is most frequent.
COMMON_SHARE = 0.5
CHUNK_BYTES = 2 << 20

LETTER = regex.compile(r"\p{L}")
# Bytes of texts in lower case: other ASCII than letters and line ends separates words.
_LETTERS_ONLY = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def gram_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of four bytes as integers, 0 where one spans two texts, and each text's start."""
    words = [b" " + (text or "").lower().encode().translate(_LETTERS_ONLY) + b" \0\0\0" for text in texts]
    data = np.frombuffer(b"".join(words), np.uint8)
    codes = np.zeros(len(data), np.uint32)
    windows = [data[i : len(data) - 3 + i].astype(np.uint32) for i in range(4)]
    codes[: len(data) - 3] = windows[0] | windows[1] << 8 | windows[2] << 16 | windows[3] << 24
    codes[: len(data) - 3][windows[3] == 0] = 0
    starts = np.cumsum([0, *map(len, words[:-1])])
    return codes, starts


def _cells(codes: np.ndarray) -> Iterator[np.ndarray]:
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    for turn in range(HASHES):
        yield ((mixed >> np.uint64(20 * turn)) & np.uint64(CELLS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    languages: list[str]  # the most frequent first, which also settles ties
    cells: np.ndarray  # a row for every 64 languages
    false_positives: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters over the n-gram codes of each language."""
        cells = np.zeros((-(-len(grams) // WORD_BITS), CELLS), np.uint64)
        filled = []
        for number, codes in enumerate(grams.values()):
            word, bit = cells[number // WORD_BITS], np.uint64(1 << number % WORD_BITS)
            for at in _cells(codes):
                word[at] |= bit
            filled.append(np.count_nonzero(word & bit) / CELLS)
        return cls(list(grams), cells, np.array(filled) ** HASHES)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the share of its n-grams that the language has."""
        best, scores = np.zeros(len(texts), int), np.zeros(len(texts))
        first, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= CHUNK_BYTES or i == len(texts) - 1:
                best[first : i + 1], scores[first : i + 1] = self._best(texts[first : i + 1])
                first, size = i + 1, 0
        known = [bool(self.languages and text and LETTER.search(text)) for text in texts]
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, np.where(known, scores, 0.0)

    def _best(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's language and its share; the first of equal ones."""
        codes, starts = gram_codes(texts)
        total = np.maximum(np.add.reduceat((codes != 0).astype(np.int64), starts), 1)
        best, most = np.zeros(len(texts), int), np.zeros(len(texts))
        for word, cells in enumerate(self.cells):
            found = np.where(codes == 0, np.uint64(0), np.uint64(2**64 - 1))
            for at in _cells(codes):
                found &= cells[at]
            first = word * WORD_BITS
            for bit, chance in enumerate(self.false_positives[first : first + WORD_BITS]):
                hits = np.add.reduceat(((found >> np.uint64(bit)) & np.uint64(1)).astype(np.int64), starts)
                share = np.clip((hits / total - chance) / (1 - chance), 0, 1)
                better = share > most
                best[better], most[better] = first + bit, share[better]
        return best, most


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language inside a task, batch by batch."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        by_language: dict[str, list[str]] = {}
        for language, text in zip(batch.column("lang").to_pylist(), texts):
            by_language.setdefault(language, []).append(text)
        for language, own in by_language.items():
            codes, counts = np.unique(gram_codes(own)[0], return_counts=True)
            real = codes != 0
            yield pa.RecordBatch.from_pydict(
                {"lang": [language] * int(real.sum()), "gram": codes[real].astype(np.int64), "n": counts[real]}
            )


def fit_filters(labelled: DataFrame, model_grams: int = MODEL_GRAMS) -> LanguageFilters:
    """Filters learnt from ``(text, lang)`` rows; null texts and languages are skipped.

    The rows are a sample of about ``TRAINING_DOCS`` per language, chosen by hash, so the
    counts that reach Spark's driver are bounded: ``model_grams`` per language.
    """
    usable = labelled.select("text", "lang", "draw").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    spark = labelled.sparkSession
    shares = small_table(
        spark, [(lang, min(1.0, TRAINING_DOCS / sizes[lang])) for lang in languages], "lang string, share double"
    )
    sample = usable.join(F.broadcast(shares), "lang").where("pmod(draw, 1000000) < share * 1000000")
    counts = sample.select("text", "lang").mapInArrow(_gram_counts, "lang string, gram bigint, n bigint")
    most_frequent = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", most_frequent).where(F.col("place") <= model_grams)
    found = kept.select("lang", "gram", "n").toArrow().sort_by("lang")
    grams, n = found["gram"].to_numpy().astype(np.uint32), found["n"].to_numpy().astype(float)
    top: dict[str, tuple[np.ndarray, np.ndarray]] = {lang: (grams[:0], n[:0]) for lang in languages}
    start = 0
    for own in found["lang"].combine_chunks().value_counts().to_pylist():  # in the order of the rows
        rows = slice(start, start + own["counts"])
        top[own["values"]] = grams[rows], n[rows] / n[rows].sum()
        start = rows.stop
    if not top:
        return LanguageFilters.of({})
    _, number = np.unique(np.concatenate([grams for grams, _ in top.values()]), return_inverse=True)
    shares = np.concatenate([share for _, share in top.values()])
    most = np.zeros(number.max(initial=-1) + 1)
    np.maximum.at(most, number, shares)
    common = np.split(shares >= COMMON_SHARE * most[number], np.cumsum([len(grams) for grams, _ in top.values()])[:-1])
    return LanguageFilters.of({lang: grams[own] for (lang, (grams, _)), own in zip(top.items(), common)})


def predict_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if
    nothing was learnt. The score is the share of the text's n-grams that the language
    has. Equal shares go to the language with more training documents.
    """
    model = docs.sparkSession.sparkContext.broadcast(filters)
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.value.predict(batch.column(text_col).to_pylist())
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def is_held_out(doc_id: Column) -> Column:
    """One document in five never trains the model."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def filters_of_documents(docs: DataFrame) -> LanguageFilters:
    """Filters learnt from the labelled documents that are not held out."""
    training = docs.where(~is_held_out(F.col("doc_id")))
    return fit_filters(training.select("text", "lang", F.xxhash64("doc_id").alias("draw")))


def languages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, root, "documents")
    return predict_languages(docs.select("doc_id", "text"), filters_of_documents(docs)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
