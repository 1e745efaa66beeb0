"""Corpus operators against brute force, libraries and exact round trips.

All texts are made up for the tests: copies, near copies, odd white space, empty and null.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import new_root
from tidewater.llm import (
    exact_dedup, language_id, line_dedup, mixing, near_duplicates, sentence_pieces, sharding, token_counts, version_sketches, web_archive,
)
from tidewater.llm.intermediate import small_table

WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
SCHEMA = "doc_id bigint, text string, source string, keep_id string"


def sentence(chance, words):
    return " ".join(chance.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(3)
    shared = "This line stands in very many documents"
    texts = [sentence(chance, 60) for _ in range(30)]
    texts += [t.replace("one", "uno", 1) for t in texts[:12]] + [t.upper() for t in texts[:6]] + [texts[0]] * 40
    texts += [f"{sentence(chance, 9)}\n {shared.upper()}\t\n\n{sentence(chance, 9)}" for _ in range(9)]
    texts += [None, "", " \n", "é É", "x", "same\nsame", "ß" * 3000, sentence(chance, 20_000)]
    return [(i, text, None if i % 9 == 0 else f"s{i % 3}", "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def as_dict(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").encode().lower()].append(i)
    for largest, best in ((True, max), (False, min)):
        expected = {i: (best(g), len(g), i == best(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
        assert as_dict(exact_dedup.find_copies(docs, keep_largest=largest)) == expected


def test_trie_spills_by_subtree():
    texts = [("a" * 50 + str(i % 40)).encode() for i in range(200)] + [b"", b"b" * 500]
    found = exact_dedup.merge_owners(((t, t, i, 1) for i, t in enumerate(texts)), True, limit=2000)
    last = {t: i for i, t in enumerate(texts)}
    assert {bytes(d): (o, c) for d, o, c in found} == {t: (last[t], n) for t, n in Counter(texts).items()}


def test_token_counts_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter, library = token_counts.TokenCounter(**token_counts.read_vocabulary(path)), Tokenizer.from_file(path)
    chance = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "你", "12", "\x1c", "\x85", "<|endoftext|>", "🤣", "ing", "!"]
    for text in ["", "x" * 5000, *("".join(chance.choices(parts, k=12)) for _ in range(500))]:
        assert counter.tokens(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_repeated_lines_stay_in_the_last_document(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = line_dedup.drop_repeated_lines(docs).select("doc_id", "text", "_n_lines", "_n_dropped")
    assert as_dict(found) == expected


def test_shared_lines_outlive_near_duplicates(spark):
    """The last holder of a line is like a document with a smaller id (3) or a larger one (6, 10)."""
    chance = random.Random(4)
    words = lambda n: " ".join(str(chance.random()) for _ in range(n))
    first, second, third = (f"{name} line that three documents share" for name in ("First", "Second", "Third"))
    copied, edited, other = words(60), words(60), words(60)
    texts = {
        1: f"{first}\nshort", 2: f"{copied}\n{first}", 3: f"{copied}\n{first}",
        4: second, 5: f"start\n{second}\n\nend\n{second} ", 6: f"{second}\n{edited}", 7: edited,
        8: third, 9: third, 10: f"{third}\n{other}", 11: other,
    }
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id bigint, text string, n_chars bigint")
    for stage in (corpus_pipeline.without_repeated_lines, corpus_pipeline.one_of_each_group):
        docs = stage(spark, docs, "")
    expected = {1: "short", 3: texts[3], 4: "", 5: texts[5], 7: edited, 8: "", 9: third, 11: other}
    assert as_dict(docs) == {i: (t, len(t)) for i, t in expected.items()}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_GRAMS, 120])
def test_near_duplicates_match_all_pairs(docs, rows, monkeypatch, block):
    """A block of 120 n-grams cuts every group, so that both passes run."""
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", block)
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    assert as_dict(near_duplicates.link_near_duplicates(docs)) == {i: (len(s), component[i]) for i, s in sets.items()}


def test_mixture_meets_its_targets(docs, rows):
    found = mixing.mix_sources(docs, [3, 1, 2], 1.5).collect()
    assert len(found) == len(rows)
    taken = Counter()
    for r in found:
        words = sum(p["words"] * p["times"] for p in r["pieces"])
        assert sum(p["words"] for p in r["pieces"]) == r["size"] and words <= 2 * r["size"]
        taken[r["target"]] += words
    assert all(abs(words - target) <= 2 * mixing.BLOCK_WORDS for target, words in taken.items())


def test_repeated_rows_get_their_own_words(spark):
    text = " ".join(map(str, range(100)))
    rows = spark.createDataFrame([(1, text, source, f"l{i}") for i, source in enumerate("aaaaaabbb")], "doc_id bigint, text string, source string, lang string")
    wanted = Counter()
    for r in mixing.mix_sources(rows, [3, 1], 0.6).collect():
        wanted[r["source"]] += sum(p["words"] * p["times"] for p in r["pieces"])
    found = Counter()
    for r in mixing.take_mixture(rows, [3, 1], 0.6).collect():
        found[r["source"]] += len(r["text"].split())
    assert found == wanted and all(wanted.values())


def test_slots_are_permuted():
    for n in (1, 2, 3, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 5))) == list(range(n))


def test_targets_stop_at_the_cap():
    targets = mixing.source_targets({"a": 10, "b": 100, None: 90}, [3, 1, 2], 1.5, 2)
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(300) and targets[None] <= 180


def test_shards_are_even_and_move_little(spark):
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    before, after = (as_dict(sharding.assign_shards(ids, n)) for n in (20, 21))
    slots = defaultdict(list)
    for shard, slot in before.values():
        slots[shard].append(slot)
    assert len(slots) == 20 and {len(s) for s in slots.values()} == {250}
    assert all(sorted(s) == list(range(250)) for s in slots.values())
    assert sum(before[i][0] != after[i][0] for i in before) < 1500


def test_archives_round_trip(spark):
    same = "<p>" + "text " * 400
    pages = [(1, "http://a/ b\r\n", same), (2, None, same), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", same)]
    path = new_root() + "/archives"
    web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    found = web_archive.read_archives(spark, path).collect()
    assert Counter(r["record_type"] for r in found) == {"response": 5, "revisit": 1}
    assert sorted(r["payload_bytes"] for r in found) == sorted(len((p[2] or "").encode()) for p in pages)
    assert [r["refers_to"] for r in found if r["record_type"] == "revisit"] == ["urn:x-page:2"]


def test_damaged_records_raise():
    record = web_archive._record(1, "u", b"body", None, "2025-01-01T00:00:00Z")
    assert web_archive.parse_record(record)[-1] == b"body"
    for damaged in (record[:-6], record.replace(b"body", b"b0dy"), record.replace(b"WARC-Date", b"WARC-Dat")):
        with pytest.raises(ValueError):
            web_archive.parse_record(damaged)


def test_sentence_pieces_match_the_library(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = sentence_pieces.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = sentence_pieces.encode(docs, model)
    found = as_dict(encoded.select("doc_id", "ids", sentence_pieces.decoded("ids", model)))
    assert found == {i: (library.encode(text or ""), text or "") for i, text, *_ in rows}


def test_long_words_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = sentence_pieces.read_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    chance = random.Random(5)
    texts = ["".join(chance.choices(letters, k=n)) for letters in ("ab", "etaoins", "=-", "1,2", "的一是你é", " ") for n in (257, 3000)]
    texts += ["=" * 1_000_000, "a" * 300_000, f"short {'the' * 200} short"]
    encoded = sentence_pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), model)
    assert {i: ids for i, (ids,) in as_dict(encoded).items()} == {i: library.encode(text) for i, text in enumerate(texts)}


@pytest.mark.parametrize("places, known", [([], 0), ([0, 1, 0, 2, 2, 1, 3], 0), ([4, 0, 70000, 5, 6, 5], 70000), ([3, 2], 4)])
def test_places_of_words_round_trip(places, known):
    assert sentence_pieces.unpack_places(sentence_pieces.pack_places(places, known)).tolist() == places


def test_words_are_shuffled_once_and_packed(spark):
    """Blocks' words go out as one text for each bucket, and their ids come back as one value: no exchange has a row for each word."""
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [" ".join(f"{a}{b}" for b in "abcdefgh") + "\n" for a in ("tion", "stra", "ment", " over")]
    encoded = sentence_pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), model)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if " Exchange " in line]
    assert len(dealt) == 3 and not any("word#" in line for line in dealt)


def test_pieces_reach_executors_without_python_workers(spark):
    """Further workers keep their memory while the words are encoded."""
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = spark.range(3).selectExpr("0 as bucket", "concat('▁word', id) as word", "array(id) as uses")
    plan = sentence_pieces.encode_words(words, model)._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan


def test_small_tables_keep_values_and_types(spark):
    schema, rows = "name string, n int, size bigint, share double", [("a", 1, 2**40, None), (None, 2, 0, 0.5)]
    for own in (rows, rows[1:], []):
        table = small_table(spark, own, schema)
        assert table.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
        assert sorted(map(tuple, table.collect()), key=str) == sorted(own, key=str)


def test_languages_of_held_out_texts(spark):
    chance = random.Random(2)
    parts = {"aa": ["the", "thing", "with"], "bb": ["une", "elle", "eau"]}
    rows = [("".join(chance.choices(parts[lang], k=3)) + " " + sentence(chance, 1), lang, i) for i in range(200) for lang in parts]
    filters = language_id.fit_filters(spark.createDataFrame([*rows, (None, "aa", 1), ("x", None, 2)], "text string, lang string, draw bigint"))
    names, scores = filters.predict(["thingwith the", "eauune elle", None, "12 !", ""])
    assert names == ["aa", "bb", "und", "und", "und"] and list(scores[2:]) == [0, 0, 0]
    empty = language_id.fit_filters(spark.createDataFrame([], "text string, lang string, draw bigint"))
    assert empty.predict(["text"])[0] == ["und"]


def test_more_languages_than_bits_of_a_cell(spark):
    words = [a + b + c for a in "bcdfg" for b in "aeiou" for c in "klmnp"]
    rows = [(f"{word} {word}", f"l{i:03}", i) for i, word in enumerate(words)]
    filters = language_id.fit_filters(spark.createDataFrame(rows[:70], "text string, lang string, draw bigint"))
    assert filters.predict([text for text, *_ in rows[:70]])[0] == [lang for _, lang, _ in rows[:70]]


def test_marks_without_a_sentence_count():
    old, new = ["!!!", "...wait", "a\n?\nb", "..."], ["???", "wait", "a\nb", "..."]
    digests = [version_sketches.paragraph_digests(texts) for texts in (old, new)]
    assert version_sketches.likeness(*digests, len(old)) == pytest.approx([0, 1 / 2, 2 / 3, 1])


def test_sketches_recover_the_difference():
    old = [f"Sentence {i}. Another {i}." for i in range(5)] + ["", "Same. Same. Same."]
    new = [*old[:4], "All new.", "", "Same. Same."]
    likeness = version_sketches.likeness(*map(version_sketches.paragraph_digests, (old, new)), len(old))
    assert likeness[:4].tolist() == [1, 1, 1, 1] and likeness[4] == 0 and likeness[5] == 1
    assert likeness[6] == pytest.approx(1 / 2, abs=0.2)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    results = [
        exact_dedup.find_copies(none), line_dedup.drop_repeated_lines(none), near_duplicates.link_near_duplicates(none),
        mixing.mix_sources(none, [1], 1.5), sharding.assign_shards(none.select("doc_id"), 4), sentence_pieces.encode(none, model),
    ]
    assert [r.count() for r in results] == [0] * len(results)
