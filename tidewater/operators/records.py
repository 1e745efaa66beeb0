"""Bronze documents to records.

A Bronze document is one JSON envelope ``{ingestion_time, page, data: [record, ...]}``.
Documents without ``data``, or with an empty array, yield no records; an invalid
document stops the job (FAILFAST), so a truncated file is never silently skipped.
Records are read as ``map<string,string>`` so key case is kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.json_raw import document_records_as_written
from tidewater.functions.text import clean_column_name, date_from_prefix
from tidewater.operators.keys import dense_keys, lead_string_prefix
from tidewater.schema import CONTRACT_FIELDS

ENVELOPE_SCHEMA = "struct<ingestion_time:string,page:int,data:array<map<string,string>>>"


class MissingFieldError(RuntimeError):
    """A required record field is absent from every record."""


class ColumnNameCollisionError(RuntimeError):
    """Two keys of one record normalise to the same column name."""


def decode_envelope(body: Column | str) -> Column:
    """The envelope in ``body``; raises unless the body is exactly one valid document."""
    col = F.col(body) if isinstance(body, str) else body
    # As an array, text after the document, a second document and an empty body show.
    documents = F.from_json(F.concat(F.lit("["), col, F.lit("]")), f"array<{ENVELOPE_SCHEMA}>", {"mode": "FAILFAST"})
    only = lambda found: F.when(F.size(found) == 1, found[0]).when(
        found.isNotNull(), F.raise_error(F.lit("a Bronze body must hold exactly one document"))
    )
    return F.transform(F.array(documents), only)[0]


def document_records(docs: DataFrame, keep: list[str] = ["path"]) -> DataFrame:
    """One row per element of each document's ``data``: ``keep``, ingestion_time,
    page, pos (0-based) and ``record`` (key names as stored)."""
    decoded = docs.select(*keep, decode_envelope("body").alias("_doc"))
    return decoded.select(
        *keep,
        F.col("_doc.ingestion_time").alias("ingestion_time"),
        F.col("_doc.page").alias("page"),
        F.posexplode("_doc.data").alias("pos", "record"),
    ).withColumn("pos", F.col("pos").cast("int"))


def record_keys(records: DataFrame) -> Column:
    """Key names of a record, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.map_keys("record")), ",")


def normalize_record_keys(records: DataFrame, column: str = "record") -> DataFrame:
    """Lower-case record keys and turn spaces into ``_``; a collision raises."""
    keys = F.map_keys(column)
    cleaned = F.transform(keys, clean_column_name)
    collision = F.size(F.array_distinct(cleaned)) < F.size(keys)
    checked = F.when(
        collision,
        F.raise_error(F.concat(F.lit("record keys collide after normalisation: "), F.array_join(keys, ","))),
    ).otherwise(F.transform_keys(column, lambda k, v: clean_column_name(k)))
    return records.withColumn(column, checked)


def key_name_counts(records: DataFrame) -> DataFrame:
    """Each raw key name with its normalised name and the number of records holding it."""
    names = records.select(F.explode(F.map_keys("record")).alias("raw_name"))
    counted = names.groupBy("raw_name").agg(F.count(F.lit(1)).alias("records"))
    return counted.select("raw_name", clean_column_name("raw_name").alias("clean_name"), "records")


def check_key_collisions(records: DataFrame) -> None:
    """Raise when two keys of one record normalise to the same name."""
    keys = F.map_keys("record")
    bad = records.where(F.size(F.array_distinct(F.transform(keys, clean_column_name))) < F.size(keys))
    if not bad.isEmpty():
        raise ColumnNameCollisionError("two keys of one record normalise to the same column name")


def field_presence(records: DataFrame, fields: list[str] = CONTRACT_FIELDS) -> list[Column]:
    """Aggregates counting, per field, the records that hold the key."""
    return [F.count_if(F.map_contains_key("record", f)).alias(f"_has_{f}") for f in fields]


def require_fields(presence_row, fields: list[str] = CONTRACT_FIELDS) -> None:
    missing = [f for f in fields if not presence_row[f"_has_{f}"]]
    if missing:
        raise MissingFieldError(f"fields absent from every record: {', '.join(missing)}")


def select_fields(records: DataFrame, keep: list[str], fields: list[str] = CONTRACT_FIELDS) -> DataFrame:
    """``keep`` then each field's value text (NULL when absent or null); others drop."""
    return records.select(*keep, *[F.col("record").getItem(f).alias(f) for f in fields])


def records_as_written(docs: DataFrame, keep: list[str] = ["path"]) -> DataFrame:
    """Like ``document_records`` but every value keeps its source text, numbers included."""
    texts = docs.select(*keep, document_records_as_written(F.col("body")).alias("_data"))
    return texts.select(*keep, F.posexplode("_data").alias("pos", "_text")).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.from_json("_text", "map<string,string>").alias("record")
    )


def numbered_records(docs: DataFrame, field: str = "id", seq: str = "seq") -> DataFrame:
    """``path, pos``, one field and the 1-based rank of each record by path, then position.

    Only documents are sorted: the number of records up to a document places its own.
    """
    values = docs.select("path", F.transform(decode_envelope("body")["data"], lambda r: r[field]).alias("_values"))
    size = F.coalesce(F.when(F.col("_values").isNotNull(), F.size("_values")), F.lit(0))
    numbered, _ = dense_keys(values, [F.col("path").asc()], lead_string_prefix(docs, "path"), "_last", weight=size)
    rows = numbered.select("path", "_last", F.size("_values").alias("_size"), F.posexplode_outer("_values").alias("pos", field))
    return rows.where("pos is not null").select("path", F.col("pos").cast("int").alias("pos"), field, F.expr("_last - _size + pos + 1").alias(seq))


def json_type(value: str) -> Column:
    """The JSON type of a VARIANT column's value; NULL for ``null``."""
    found = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object"}
    return F.when(found != "VOID", F.coalesce(F.create_map(*(F.lit(x) for pair in names.items() for x in pair))[found], F.lit("number")))


def daily_field_types(docs: DataFrame) -> DataFrame:
    """``date, field, types, records`` for each record key, spelled as stored, and day of its documents.

    ``types`` are the JSON types of the day's values in alphabetical order; ``null`` counts
    only where there is no other.
    """
    data = F.try_variant_get(F.parse_json("body"), "$.data", "array<variant>")
    values = (
        docs.select(date_from_prefix("path").alias("date"), F.explode(data).alias("_record"))
        .select("date", F.explode(F.variant_get("_record", "$", "map<string,variant>")).alias("field", "_value"))
        .select("date", "field", json_type("_value").alias("_type"))
    )
    # At most one row per day, field and type after the first count.
    counted = values.groupBy("date", "field", "_type").agg(F.count(F.lit(1)).alias("_n"))
    types = F.array_join(F.sort_array(F.collect_set("_type")), ",")
    return counted.groupBy("date", "field").agg(F.when(types == "", "null").otherwise(types).alias("types"), F.sum("_n").alias("records"))


def type_changes(daily: DataFrame) -> DataFrame:
    """``date, field, types_before, types, records`` where a field differs from the day before it in the data.

    A field that appears has NULL ``types_before``; one that vanishes has NULL ``types`` and no records.
    """
    # One row per day.
    in_order = Window.orderBy("date")
    days = daily.select("date").distinct().select("date", F.lag("date").over(in_order).alias("_day_before"), F.lead("date").over(in_order).alias("_day_after"))
    by_field = Window.partitionBy("field").orderBy("date")
    seen = daily.join(days, "date").withColumns({
        "types_before": F.when(F.lag("date").over(by_field) == F.col("_day_before"), F.lag("types").over(by_field)),
        "_seen_after": F.lead("date").over(by_field),
    })
    changed = seen.where(~F.col("types").eqNullSafe(F.col("types_before"))).select("date", "field", "types_before", "types", "records")
    gone = seen.where(F.col("_day_after").isNotNull() & ~F.col("_day_after").eqNullSafe(F.col("_seen_after")))
    absent = F.lit(None).cast("string").alias("types"), F.lit(0).cast("bigint").alias("records")
    return changed.unionByName(gone.select(F.col("_day_after").alias("date"), "field", F.col("types").alias("types_before"), *absent))
