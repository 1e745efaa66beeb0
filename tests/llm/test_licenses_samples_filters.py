"""License scans, resampling and the filter audit against brute force.

All texts are made up for the tests: license lines, copies, odd characters, empty and null.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tidewater.llm import filter_audit, importance_resampling, license_scan

WORDS = "the of a this work version 2 license under mit gnu general public apache cc by nc software".split()
SCHEMA = "doc_id bigint, text string, source string, found string, row int, low int, label string"


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    prose = lambda n: " ".join(chance.choices(WORDS, k=n))
    texts = [prose(chance.choice([3, 30, 80, 400])) for _ in range(60)]
    texts += ["Released under the MIT\tLicense.", "Licensed under CC BY-NC 4.0.", "MIT licenseé", "the ＭIT License", "mit mit license " * 90]
    texts += ["x" * 63 + " gnu General\npublic LICENSE", "w " * 62 + "gnu general public license", "w " * 63 + "gnu general public license"]
    texts += [None, "", " \n", "$", "ÀÉ ß", "Ⅷ 12,5", "AB cd " * 30, prose(20_000)] + [texts[0]] * 30 + [texts[1]] * 3
    return [(i, text, [None, "", "a", "b"][i % 4], "clash", 1, 2, "x") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def places(words, phrase):
    return [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]


@pytest.mark.parametrize("block_words", [64, 5])
def test_every_license_block_is_found(docs, rows, block_words):
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(docs, block_words=block_words).collect()}
    longest = max(len(text.split()) for text, _ in license_scan.PHRASES + license_scan.NOTICES)
    for i, text, *_ in rows:
        words = words_of(text)
        expected = [(label, True, at, 1.0) for phrase, label in license_scan.PHRASES for at in places(words, phrase.split())]
        for notice, label in license_scan.NOTICES:
            own = set(notice.split())
            for start in range(0, len(words), block_words):
                share = len(own & set(words[start : start + block_words + longest - 1])) / len(own)
                expected += [(label, False, start, share)] if share >= 0.8 else []
        assert (found[i]["n_words"], sorted(map(tuple, found[i]["found"]))) == (len(words), sorted(set(expected))), text


def test_scan_of_no_documents(docs):
    assert license_scan.scan_licenses(docs.where("false")).collect() == []


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 37), (1, 0), (1, 100)])
def test_resampling_draws_the_highest_scores(spark, docs, rows, longest, percent):
    target = spark.createDataFrame([(1, "This work: MIT license, version 2"), (2, None)], "item_id bigint, text string")

    def buckets(words):
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(run.encode()) % 500 for run in runs]

    own = {i: buckets(words_of(text)) for i, text, *_ in rows}
    corpus, wanted = Counter(b for runs in own.values() for b in runs), Counter(buckets(words_of("This work: MIT license, version 2")))
    total, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + 500) / ((corpus[b] + 1) * (all_wanted + 500))))
    expected = {}
    for i, runs in own.items():
        chance = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, runs))
        expected[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32))), None]
    eligible = sorted((i for i, text, *_ in rows if len(words_of(text)) >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1):
        expected[i][3] = rank
    drawn = importance_resampling.resample(docs, target, percent=percent, longest=longest, buckets=500, seed=7)
    assert drawn.columns == [c for c in docs.columns if c != "text"] + ["_n_features", "_weight", "_score", "_rank"]
    assert {r["doc_id"]: [r["_n_features"], r["_weight"], r["_score"], r["_rank"]] for r in drawn.collect()} == expected


def test_resampling_counts_repeated_and_missing_ids(spark, docs):
    """Twelve equal rows and as many without an id: half of them are drawn, all of the former."""
    text = "twenty " * 20
    same = spark.createDataFrame([(i, text) for i in [4] * 12 + [None] * 12], "doc_id bigint, text string")
    drawn = importance_resampling.resample(same.where("doc_id = 4"), same, percent=50).where("_rank is not null")
    assert sorted(r["_rank"] for r in drawn.collect()) == [1, 2, 3, 4, 5, 6]
    assert importance_resampling.resample(same, same, percent=50).where("_rank is not null").count() == 12
    assert importance_resampling.resample(docs.where("false"), same).collect() == []


@pytest.mark.parametrize("shard_words", [1 << 20, 50])
def test_filter_audit_matches_a_replay_of_all_orders(spark, docs, rows, monkeypatch, shard_words):
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", shard_words)
    labels = spark.createDataFrame([(i, i % 3 == 0, i % 5 == 0) for i in range(0, len(rows), 2)] + [(0, False, True), (None, True, True)], "id bigint, good boolean, toxic boolean")
    first = {}
    for i, text, *_ in rows:
        first.setdefault(text or "", i)
    judged = []
    for i, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None, "E": first[text] < i,
        }
        judged.append((source or "", {f for f, hit in fails.items() if hit}, i % 6 == 0, i % 10 == 0))
    expected, over_all = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, permutations("ABCDE")):
        for part, fails, good, toxic in judged:
            hits = [f for f in order if f in fails]
            over_all.update((part, f) for f in hits[:1])
            for step, f in enumerate(order, 1):
                removed = hits[:1] == [f]
                gone = bool(fails & set(order[:step]))
                counts = [not gone, removed, f in fails and not removed, fails == {f}, removed and good, removed and toxic]
                row = expected[part, order, step]
                row[:] = [a + b for a, b in zip(row, counts)]
    audit = filter_audit.audit_filters(filter_audit.failed_filters(docs), labels).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in audit} == {k: [*v, over_all[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}


def test_words_have_one_number_in_all_shards(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_WORDS", 50)
    matrix = filter_audit.term_matrix(docs.selectExpr("doc_id id", "source part", "text"), 5).collect()
    numbers = defaultdict(set)
    for row in matrix:
        counted = Counter((rows[row["id"]][1] or "").encode().split())
        assert list(counted.values()) == row["counts"]
        for word, number in zip(counted, row["terms"]):
            numbers[word].add(number)
    assert {len(n) for n in numbers.values()} == {1} and len({min(n) for n in numbers.values()}) == len(numbers)


def test_audit_of_no_documents(spark, docs):
    labels = spark.createDataFrame([], "id bigint, good boolean, toxic boolean")
    assert filter_audit.audit_filters(filter_audit.failed_filters(docs.where("false")), labels).collect() == []
