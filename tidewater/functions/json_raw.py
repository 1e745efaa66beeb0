"""JSON decoding that keeps every literal exactly as written.

Spark's JSON reader re-renders numbers (``8.497e-05`` becomes ``8.497E-5``). Where a
contract asks for values or records as written in the document, these Arrow-batched
pandas UDFs decode with the standard library instead; everything downstream is Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

# Ship this module's code with the UDFs, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = " \t\n\r"


class _Literal(str):
    """A number kept as its source text."""


def _keep(text: str) -> _Literal:
    return _Literal(text)


def _literal_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_float=_keep, parse_int=_keep, parse_constant=_keep)


def _render(value: object) -> str | None:
    """Text of a decoded JSON value: strings bare, numbers as written, others as JSON."""
    if value is None:
        return None
    if isinstance(value, _Literal):
        return str(value)
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return _encode(value)


def _encode(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, _Literal):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(_encode(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _encode(v) for k, v in value.items()) + "}"


def _reject_constant(name: str) -> None:
    """NaN and the infinities are no JSON, though Python reads them."""
    raise ValueError(name)


def array_element_texts(text: str | None) -> list[str] | None:
    """Source text of each element of a top-level JSON array; None unless ``text`` is
    a valid JSON array."""
    if text is None:
        return None
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    try:
        i = 0
        n = len(text)
        while i < n and text[i] in _WS:
            i += 1
        if i >= n or text[i] != "[":
            return None
        i += 1
        out: list[str] = []
        while True:
            while i < n and text[i] in _WS:
                i += 1
            if i < n and text[i] == "]" and not out:
                i += 1
                break
            _, end = decoder.raw_decode(text, i)
            out.append(text[i:end])
            i = end
            while i < n and text[i] in _WS:
                i += 1
            if i < n and text[i] == ",":
                i += 1
                continue
            if i < n and text[i] == "]":
                i += 1
                break
            return None
        while i < n and text[i] in _WS:
            i += 1
        return out if i == n else None
    except ValueError:
        return None


def is_json(text: str | None) -> bool:
    """Whether ``text`` is one valid JSON document of any kind."""
    try:
        json.loads(text or "", parse_constant=_reject_constant)
    except ValueError:
        return False
    return True


def data_field_texts(body: str) -> list[list[dict[str, str | None]]] | None:
    """Per element of a document's ``data`` array, its (key, text) pairs as written.

    Raises on an invalid document; None when ``data`` is absent or not an array.
    """
    doc = _literal_decoder().decode(body)
    data = doc.get("data") if isinstance(doc, dict) else None
    if not isinstance(data, list):
        return None
    return [
        [{"key": k, "value": _render(v)} for k, v in rec.items()] if isinstance(rec, dict) else []
        for rec in data
    ]


def data_records_text_only(body: str) -> list[str] | None:
    """Each record of ``data`` re-encoded as a JSON object whose values are all text,
    exactly as written (numbers included); Spark then reads it as map<string,string>."""
    records = data_field_texts(body)
    if records is None:
        return None
    return [json.dumps({p["key"]: p["value"] for p in rec}, ensure_ascii=False) for rec in records]


@F.pandas_udf(ArrayType(StringType()))
def json_array_elements(texts: pd.Series) -> pd.Series:
    """Element texts of JSON array bodies; NULL for anything that is not a valid array."""
    return texts.map(array_element_texts)


@F.pandas_udf(ArrayType(StringType()))
def document_records_as_written(bodies: pd.Series) -> pd.Series:
    """Records of Bronze documents as text-only JSON objects; an invalid body raises."""
    return bodies.map(lambda b: None if b is None else data_records_text_only(b))


@F.pandas_udf(BooleanType())
def valid_json(texts: pd.Series) -> pd.Series:
    """By the same decoder as ``json_array_elements``, for documents of any kind."""
    return texts.map(is_json).astype(bool)
