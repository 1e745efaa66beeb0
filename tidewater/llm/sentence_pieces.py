"""Encoding and decoding with a SentencePiece BPE model, as relations.

1. Documents are cut into words once: a block of documents keeps its distinct words and,
   for every document, the places of its words among them. A very long word is cut into
   its pieces here, as its lattice would grow with the square of its length. The words of
   a block travel in buckets, one text for each: their order stands for their places.
2. The lattice of each distinct word of the corpus: all substrings of bounded length,
   joined to the table of pieces and grouped by word.
3. A fold over each lattice in order of merge priority joins what the model joins.
4. Every block gets the pieces of its words back, bucket by bucket in the same order, and
   its documents look them up by place.

Decoding maps ids back to the bytes of their pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tidewater.llm.intermediate import small_table, stored
from tidewater.sources.tables import read_table

GAP = "▁"  # how pieces write a space
# No piece joins letters with other characters but leading gaps, nor anything with a line feed.
WORD = re.compile(rf"\n|{GAP}*[^\W\d_¹²³]+|{GAP}*(?:[^\w{GAP}\n]|[\d_¹²³])+|{GAP}+")

# A block ends with the document that brings it to so many words, a part of it likewise.
BLOCK_WORDS = 1 << 23
PART_WORDS = 1 << 21
# Documents whose ids are put together at once.
SLICE = 256
# Words of more characters are merged by a queue.
LONG_WORD = 256

Batches = Iterator[pa.RecordBatch]


@dataclass
class PieceModel:
    pieces: list[str]  # in merge order
    piece_ids: list[int]
    byte_ids: list[int]
    hex_bytes: list[str]  # of every id, gaps as spaces; control pieces have none
    longest: int


def read_model(path: str) -> PieceModel:
    """Read a BPE model with byte fallback that leaves text as it is; others raise."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    kinds = model.SentencePiece
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback or not plain:
        raise ValueError(f"not a BPE model with byte fallback and plain text: {path}")
    normal = sorted((-p.score, i, p.piece) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL)
    pieces, ids = [text for _, _, text in normal], [i for _, i, _ in normal]
    other = {p.type for p in model.pieces} - {kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN}
    if other or any(WORD.fullmatch(text) is None for text in pieces):
        raise ValueError(f"pieces that span words or are matched before merging: {path}")
    byte_of = {i: int(p.piece[3:5], 16) for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    texts = {i: text.replace(GAP, " ").encode().hex() for text, i in zip(pieces, ids)} | {i: f"{b:02x}" for i, b in byte_of.items()}
    hexes = [texts.get(i, "") for i in range(len(model.pieces))]
    return PieceModel(pieces, ids, sorted(byte_of, key=byte_of.get), hexes, max(map(len, pieces)))


def merged(word: str, ranks: dict[str, int]) -> list[str]:
    """The texts of a word's pieces, and characters without one, in time that grows almost with its length.

    The best pair of neighbours is joined first, the leftmost of equal ones. Each text
    encoded on its own gives the same piece again, as nothing outside took part in it.
    """
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    queue = [(ranks[word[i : i + 2]], i, i + 2) for i in range(len(word) - 1) if word[i : i + 2] in ranks]
    heapify(queue)
    while queue:
        _, start, end = heappop(queue)
        middle = after[start]
        if not start < middle < end or after[middle] != end:
            continue  # one of the two was joined with another before
        after[start], after[middle] = end, 0
        pairs = [(before[start], end)] if start else []
        if end < len(word):
            before[end] = start
            pairs.append((start, after[end]))
        for pair in pairs:
            rank = ranks.get(word[slice(*pair)])
            if rank is not None:
                heappush(queue, (rank, *pair))
    texts, at = [], 0
    while at < len(word):
        texts.append(word[at : after[at]])
        at = after[at]
    return texts


def words_of(text: str | None, ranks: dict[str, int]) -> list[str]:
    words = WORD.findall(GAP + text.replace(" ", GAP)) if text else []
    if max(map(len, words), default=0) <= LONG_WORD:
        return words
    return [part for word in words for part in (merged(word, ranks) if len(word) > LONG_WORD else [word])]


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers. Most are below 65,536: kept apart, their upper halves take little room."""
    halves = numbers.astype(np.int32).view(np.uint16).reshape(-1, 2).T
    return zstandard.ZstdCompressor(level=9).compress(halves.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    halves = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint16).reshape(2, -1)
    return np.ascontiguousarray(halves.T).view(np.int32).ravel()


def pack_places(places: Sequence[int], known: int) -> bytes:
    """Compress places of words; ``known`` words have places from before.

    A new word has the next free place, so 0 stands for it.
    """
    own = np.empty(len(places) + 1, np.int32)
    own[0], own[1:] = known - 1, places
    seen = np.maximum.accumulate(own)[:-1]
    own[0] = known
    own[1:] = np.where(own[1:] > seen, 0, own[1:] + 1)
    return pack(own)


def unpack_places(packed: bytes) -> np.ndarray:
    own = unpack(packed)
    known, places = own[0], own[1:] - 1
    new = places < 0
    places[new] = known + np.arange(new.sum())
    return places


BLOCKS = "block bigint, bucket int, words string, ids array<bigint>, sizes array<int>, places binary"


def _blocks(batches: Batches, ranks: dict[str, int], buckets: int) -> Batches:
    """Parts of blocks (``ids``, ``sizes`` in words, ``places``), then each block's ``words`` by bucket.

    A last part without ``ids`` has the bucket of every place.
    """
    schema = pa.schema({
        "block": pa.int64(), "bucket": pa.int32(), "words": pa.string(),
        "ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()), "places": pa.binary(),
    })
    block = TaskContext.get().partitionId() << 32
    place: defaultdict[str, int] = defaultdict()
    ids, sizes, places, filled, known = [], [], array("i"), 0, 0

    def rows(*values: dict[str, object]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"block": block, **own} for own in values], schema)

    def part() -> pa.RecordBatch:
        return rows({"ids": ids, "sizes": sizes, "places": pack_places(places, known)})

    def words() -> pa.RecordBatch:
        dealt: defaultdict[int, list[str]] = defaultdict(list)
        own = [crc32(word.encode()) % buckets for word in place]
        for word, bucket in zip(place, own):
            dealt[bucket].append(word if word != "\n" else "")  # no other word has a line feed
        return rows({"places": pack(np.array(own))}, *({"bucket": k, "words": "\n".join(v)} for k, v in dealt.items()))

    place.default_factory = place.__len__
    for batch in batches:
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            before = len(places)
            places.extend(map(place.__getitem__, words_of(text.as_py(), ranks)))
            ids.append(doc)
            sizes.append(len(places) - before)
            if len(places) + len(ids) >= PART_WORDS:
                yield part()
                filled += len(places) + len(ids)
                ids, sizes, places, known = [], [], array("i"), len(place)
            if filled >= BLOCK_WORDS:
                if place:
                    yield words()
                block, filled, known = block + 1, 0, 0
                place.clear()
    if ids:
        yield part()
    if place:
        yield words()


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """``bucket, uses, ids`` for rows of distinct words (``bucket, word, uses``): the ids of their pieces.

    Rows that lie in one partition by their bucket stay there.

    A byte string marks with 1 where pieces begin and end; at first that is everywhere.
    Candidates come in merge order, then from left to right. One whose two ends still
    stand takes the marks between them away. A character without a piece becomes its bytes.

    A candidate is one number, in order: its rank (24 bits), start (32) and length (8).
    """
    no_piece = (1 << 23) - 1
    pieces = small_table(words.sparkSession, list(enumerate(model.pieces)), "rank bigint, piece string")
    # Joining by a number costs under a third of joining by a string; the texts are compared after.
    pieces = pieces.withColumn("hash", F.xxhash64("piece"))
    spans = (
        words.withColumn("number", F.monotonically_increasing_id())
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.char_length("word"))))
        .withColumn("len", F.explode(F.sequence(F.lit(1), F.least(F.lit(model.longest), F.char_length("word") - F.col("start") + 1))))
        .withColumn("span", F.expr("substring(word, start, len)"))
        .withColumn("hash", F.xxhash64("span"))
    )
    # The table of pieces has the size of the model file, whatever the corpus.
    lattice = (
        spans.join(F.broadcast(pieces), "hash", "left")
        .where("piece = span or len = 1")
        .select(
            "bucket", "number", F.expr("if(start = 1 and len = 1, struct(word, uses), null)").alias("own"),  # once is enough
            F.expr(f"shiftleft(if(piece = span, rank, {no_piece}L), 40) + shiftleft(cast(start as bigint), 8) + len").alias("edge"),
        )
        .groupBy("bucket", "number")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"), F.first("own", ignorenulls=True).alias("own"))
        .select("bucket", "own.*", "edges")
    )
    start, length, rank = "cast(shiftright(e, 8) & 4294967295 as int)", "cast(e & 255 as int)", "cast(shiftright(e, 40) as int)"
    inner = f"substring(X'{'00' * model.longest}', 1, {length} - 1)"
    ends = f"substring(marks, {start}, 1) = X'01' and substring(marks, {start} + {length}, 1) = X'01'"
    character = "cast(substring(word, cast(shiftright(p, 24) as int), 1) as binary)"
    look_up = lambda numbers, at: f"cast(split('{','.join(map(str, numbers))}', ',')[{at}] as int)"
    byte = look_up(model.byte_ids, f"cast(conv(hex(substring({character}, i, 1)), 16, 10) as int)")
    as_bytes = f"transform(sequence(1, octet_length({character})), i -> {byte})"
    ids = f"if(p & 16777215 = {no_piece}, {as_bytes}, array({look_up(model.piece_ids, 'cast(p & 16777215 as int)')}))"
    return (
        lattice.withColumn("marks", F.expr(
            "aggregate(edges, cast(repeat('\u0001', char_length(word) + 1) as binary), (marks, e) -> "
            f"if({length} > 1 and {ends}, overlay(marks placing {inner} from {start} + 1), marks))"
        ))
        .withColumn("edges", F.expr(f"filter(edges, e -> {ends} and ({length} = 1 or substring(marks, {start} + 1, {length} - 1) = {inner}))"))
        .withColumn("places", F.expr(f"sort_array(transform(edges, e -> shiftleft(cast({start} as bigint), 24) + {rank}))"))
        .select("bucket", "uses", F.expr(f"flatten(transform(places, p -> {ids}))").alias("ids"))
    )


def _pack_ids(batches: Batches) -> Batches:
    """The ids of many words in order (``found``) as one value: how many words, the size of each, and all ids."""
    for batch in batches:
        packed = []
        for found in batch.column("found"):
            order = np.argsort(found.values.field("at").to_numpy())
            ids = found.values.field("ids").take(pa.array(order))
            packed.append(pack(np.concatenate([[len(ids)], ids.value_lengths().to_numpy(), ids.flatten().to_numpy()])))
        yield pa.RecordBatch.from_arrays([batch.column("word_block"), batch.column("bucket"), pa.array(packed, pa.binary())], ["word_block", "bucket", "ids"])


def _encode_block(parts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of every document, put together from those of the block's words."""
    by_bucket = [unpack(row["ids"]) for row in words.sort_by("bucket").to_pylist()]
    none = [np.zeros(0, np.int32)]
    sizes = np.concatenate(none + [own[1 : own[0] + 1] for own in by_bucket])
    codes = np.concatenate(none + [own[own[0] + 1 :] for own in by_bucket])
    starts, lengths = np.zeros_like(sizes, np.int64), np.zeros_like(sizes)
    texts = []
    for part in parts.select(["ids", "sizes", "places"]).to_pylist():
        if part["ids"] is None:
            order = np.argsort(unpack(part["places"]), kind="stable")
            starts[order], lengths[order] = np.cumsum(sizes) - sizes, sizes
        else:
            texts.append(part)
    tables = []
    for part in texts:
        all_places, bounds = unpack_places(part["places"]), np.concatenate([[0], np.cumsum(part["sizes"])])
        for first in range(0, len(part["ids"]), SLICE):
            ids, own_bounds = part["ids"][first : first + SLICE], bounds[first : first + SLICE + 1]
            places = all_places[own_bounds[0] : own_bounds[-1]]
            ends = np.concatenate([[0], np.cumsum(lengths[places])]).astype(np.int64)
            shift = np.repeat(starts[places] - ends[:-1], lengths[places])
            own = codes[shift + np.arange(ends[-1])]
            offsets = ends[own_bounds - own_bounds[0]].astype(np.int32)
            tables.append(pa.table({"id": pa.array(ids, pa.int64()), "ids": pa.ListArray.from_arrays(offsets, pa.array(own, pa.int32()))}))
    return pa.concat_tables(tables)


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids`` for each row: the pieces of its text, without begin or end marks.

    Null and empty texts have no pieces. Rows that repeat an id are encoded one by one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    ranks = spark.sparkContext.broadcast({piece: rank for rank, piece in enumerate(model.pieces)})
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(rows.mapInArrow(lambda batches: _blocks(batches, ranks.value, buckets), BLOCKS), "word-blocks", compression="zstd")
    # Dealt out by bucket once: all that follows up to the packed ids keeps to that.
    words = (
        blocks.where("words is not null").select("block", "bucket", "words").repartitionById(buckets, F.col("bucket"))
        .select("block", "bucket", F.posexplode(F.split("words", "\n")).alias("at", "word"))
        .withColumn("word", F.expr("if(word = '', '\\n', word)"))
        .groupBy("word", "bucket").agg(F.collect_list(F.struct("block", "at")).alias("uses"))  # a block has a word once
    )
    used = (
        encode_words(words, model).select("bucket", "ids", F.inline("uses"))
        .groupBy(F.col("block").alias("word_block"), "bucket").agg(F.collect_list(F.struct("at", "ids")).alias("found"))
        .mapInArrow(_pack_ids, "word_block bigint, bucket int, ids binary")
    )
    parts = blocks.where("places is not null").select("block", "ids", "sizes", "places")
    return (
        parts.groupBy("block").cogroup(used.groupBy("word_block"))
        .applyInArrow(_encode_block, "id bigint, ids array<int>")
        .withColumnRenamed("id", id_col)
    )


def decoded(ids: str, model: PieceModel) -> Column:
    """The text of a column of ids; bytes that are no valid UTF-8 become U+FFFD."""
    pieces = F.split(F.lit(",".join(model.hex_bytes)), ",")  # folded into one constant
    joined = F.array_join(F.transform(ids, lambda i: pieces[i]), "")
    return F.substring(F.make_valid_utf8(F.unhex(joined).cast("string")), 2, 2**31 - 1)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as pieces, and the digest of the text that they decode to."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode(read_table(spark, root, "documents"), model).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2(decoded("ids", model), 256).alias("decoded_sha256")
    )
