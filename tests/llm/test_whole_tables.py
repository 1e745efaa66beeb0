"""Corpus queries as whole tables, against brute force or the tokenizer's own library."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import data_root
from tidewater.llm import language_id, token_counts, version_sketches, web_archive


@pytest.fixture(scope="module")
def odd():
    return data_root("odd")


@pytest.fixture(scope="module")
def documents(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang").collect()


def test_archives_return_every_page(spark, odd):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    holders = defaultdict(list)
    for page, payload in pages.items():
        holders[payload].append(page)
    expected = {}
    for page, payload in pages.items():
        first = max(holders[payload]) if len(payload) >= 1000 else page
        kind = ("response", None) if first == page else ("revisit", first)
        expected[page] = (len(payload), hashlib.sha1(payload).hexdigest(), *kind)
    assert {r[0]: tuple(r)[1:5] for r in web_archive.archived_pages(spark, odd).collect()} == expected


def test_token_counts_equal_the_library_on_every_document(spark, odd, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in documents}
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.document_token_counts(spark, odd).collect()}
    counts = {i: len(library.encode(text, add_special_tokens=False).ids) for i, text in texts.items()}
    assert found == {i: (len(texts[i].encode()), n, n > 1024) for i, n in counts.items()}


def test_languages_of_held_out_documents(spark, odd, documents):
    truth = {r["doc_id"]: r["lang"] for r in documents}
    judged = language_id.languages_of_documents(spark, odd).collect()
    assert len(judged) == len(truth)
    known = [r for r in judged if r["held_out"] and truth[r["doc_id"]] and r["lang_pred"] != language_id.UNKNOWN]
    right = sum(r["lang_pred"] == truth[r["doc_id"]] for r in known)
    assert len(known) > 100 and right >= 0.98 * len(known)


def test_likeness_of_long_versions_needs_larger_sketches(spark):
    """Versions that differ in many more paragraphs than the first sketch has cells. Made up for the test."""
    chance = random.Random(8)
    paragraph = lambda: " ".join(str(chance.random()) for _ in range(4))
    rows, expected = [], {}
    for i, changed in enumerate([0, 1, 30, 400, 1000]):
        old = [paragraph() for _ in range(1000)]
        new = [paragraph() for _ in range(changed)] + old[changed:]
        rows.append((i, "\n".join(old), "\n".join(new)))
        shared = [Counter(version_sketches.paragraph_digests(["\n".join(text)])[1].tolist()) for text in (old, new)]
        expected[i] = (shared[0] & shared[1]).total() / (shared[0] | shared[1]).total()
    docs = spark.createDataFrame([*rows, (9, None, ""), (10, rows[0][1], None)], "doc_id bigint, text string, edited string")
    found = version_sketches.compare_versions(docs, "doc_id", "text", {"edited": "near"}, []).withColumn(
        "same", F.col("text_fingerprint") == F.col("edited_fingerprint")
    )
    found = {r["doc_id"]: (r["near"], r["same"]) for r in found.collect()}
    assert {i: near for i, (near, _) in found.items()} == pytest.approx(expected | {9: 1, 10: 0})
    assert {i for i, (_, same) in found.items() if same} == {0, 9}
