"""Token counts of byte-level BPE vocabularies, without producing the tokens.

A word starts as one symbol per UTF-8 byte. A heap holds its adjacent pairs by merge
rank, a linked list its symbols; each merge removes one symbol, so the count is the
number of bytes less the number of merges. No token ids are looked up or emitted.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import text_or_empty
from tidewater.sources.tables import read_table

# How a byte-level vocabulary cuts text into words: contractions, then runs of letters,
# numbers or other signs with one leading space, then white space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_WORDS = 400_000
CACHED_LENGTH = 40


def byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the others for U+0100 and up.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(others)}


def read_vocabulary(path: str) -> dict:
    """Merges and special strings of a tokenizer file; other kinds of tokenizer raise."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec["pre_tokenizer"] or {}
    plain = spec["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and not split["add_prefix_space"]
    if not plain or spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    return {"merges": merges, "specials": [t["content"] for t in spec["added_tokens"]]}


class TokenCounter(dict):
    """Maps a word to its number of tokens; remembers short words."""

    def __init__(self, merges: list[tuple[str, str]], specials: list[str]):
        super().__init__()
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.letters = byte_letters()
        by_length = sorted(specials, key=len, reverse=True)
        self.specials = regex.compile("|".join(map(regex.escape, by_length))) if specials else None

    def __missing__(self, word: str) -> int:
        count = self.merged_length(word.encode("utf-8").decode("latin-1").translate(self.letters))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def merged_length(self, letters: str) -> int:
        ranks, size = self.ranks, len(letters)
        symbols: list[str | None] = list(letters)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(letters, letters[1:])) if pair in ranks]
        heapify(heap)
        count = size
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= size or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # an earlier merge changed this pair
            symbols[i] += symbols[j]
            symbols[j] = None
            k = after[i] = after[j]
            count -= 1
            if k < size:
                before[k] = i
                if (right := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (right, i))
            if (h := before[i]) >= 0 and (left := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (left, h))
        return count

    def tokens(self, text: str) -> int:
        """Tokens of a text; each special string inside it is one token."""
        if self.specials is None or not self.specials.search(text):
            return sum(map(self.__getitem__, WORDS.findall(text)))
        parts = self.specials.split(text)
        return len(parts) - 1 + sum(self[word] for part in parts for word in WORDS.findall(part))


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """The number of tokens of ``text``; null and empty texts have none.

    The vocabulary is read where the job is planned and sent to the executors once; its
    size is that of the file, whatever the data.
    """
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(**vocabulary.value)
        for texts in batches:
            yield pd.Series([counter.tokens(x) for x in texts], dtype="int64")

    return count(text_or_empty(text))


def count_tokens(
    docs: DataFrame, vocabulary_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit`` for each row; a null text counts as empty."""
    text = F.col(text_col)
    return docs.select(
        id_col,
        F.octet_length(text_or_empty(text)).cast("bigint").alias("n_bytes"),
        token_count(docs.sparkSession, text, vocabulary_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, root, "documents"), path, limit=1024)
