"""Inputs at the edge of what the layers accept; all rows are made up for the tests."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tidewater.functions.json_raw import array_element_texts
from tidewater.functions.text import ISO_DATE_TIME
from tidewater.operators.profile import sample_skewness
from tidewater.operators.records import document_records

ENVELOPE = '{"ingestion_time": "t", "page": 1, "data": [{"id": "a"}]}'


@pytest.mark.parametrize("body", [ENVELOPE + " rest", ENVELOPE + "," + ENVELOPE, ENVELOPE + ENVELOPE, ""])
def test_body_that_is_not_one_document_raises(spark, body):
    with pytest.raises((PySparkException, Py4JJavaError)):
        document_records(spark.createDataFrame([("p", body)], "path string, body string")).collect()


def test_body_with_one_document_is_read(spark):
    docs = spark.createDataFrame([("p", ENVELOPE), ("q", '{"status": 1}'), ("r", None)], "path string, body string")
    assert [(r["path"], r["record"]) for r in document_records(docs).collect()] == [("p", {"id": "a"})]


def test_constants_are_no_json():
    assert array_element_texts('[{"a": NaN}]') is None
    assert array_element_texts('[{"a": 1}]') == ['{"a": 1}']


def test_time_followed_by_a_line_feed_does_not_match(spark):
    times = spark.createDataFrame([("2025-01-01T00:00:00Z\n",), ("2025-01-01T00:00:00Z",)], "t string")
    assert [r[0] for r in times.select(F.col("t").rlike(ISO_DATE_TIME)).collect()] == [False, True]


def test_skewness_of_three_values(spark):
    value = spark.createDataFrame([(1.0,), (2.0,), (9.0,)], "x double").agg(sample_skewness("x")).first()[0]
    assert value == pytest.approx(1.6309, abs=1e-3)
