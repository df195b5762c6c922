"""Raw API pages: flatten bodies into stream records and watch the record schema.

Pages are parsed with ``from_json`` in FAILFAST mode: a body that is not JSON
fails the job instead of being silently read as NULL (which would undercount a
poll). Any number of polls is parsed in one distributed pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, MapType, StringType, StructField, StructType, VariantType

from viewlens.sources.schemas import CAPTURED, DECLARED_RECORD_FIELDS, PAGE_BODY, RECORD

_FAILFAST = {"mode": "FAILFAST"}
# The page envelope with each record kept as a key -> raw JSON value map, to see
# exactly which keys a record carries.
_KEYED_BODY = StructType([StructField("data", ArrayType(MapType(StringType(), StringType())), True)])


def parse_body(schema: StructType) -> Column:
    """The JSON object in ``body``. Anything else, such as an empty body or text after the
    object, fails the job; a null body stays null."""
    objects = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), ArrayType(schema), _FAILFAST)
    wrong = F.raise_error(F.concat(F.lit("not one JSON object: "), F.substring("body", 1, 100)))
    return F.when(F.col("body").isNotNull(), F.when(F.size(objects) == 1, objects[0]).otherwise(wrong.cast(schema)))


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every page, with its 0-based position in the page.

    Bodies that are ``{}``, lack ``data`` or hold an empty array give no rows.
    Missing record fields are NULL and fields beyond the declared record are dropped.
    """
    parsed = pages.select("fetch_id", "polled_at", "page_no", parse_body(PAGE_BODY).alias("b"))
    exploded = parsed.select("fetch_id", "polled_at", "page_no", F.posexplode("b.data").alias("position", "r"))
    return exploded.select(
        "fetch_id",
        "polled_at",
        "page_no",
        F.col("position").cast("int"),
        *[F.col(f"r.{f.name}").alias(f.name) for f in RECORD.fields],
    )


# The types of JSON values that each type of column takes as they are, null aside.
_FITTING = {
    StringType(): ("STRING",),
    LongType(): ("BIGINT",),
    BooleanType(): ("BOOLEAN",),
    ArrayType(StringType()): ("ARRAY<STRING>", "ARRAY<VOID>"),
}


def rescue_records(pages: DataFrame) -> DataFrame:
    """One row per record like ``explode_pages``, with all that the declared columns do not take.

    A declared field fills its column if its JSON value has the column's type; nothing is
    converted. Any other value, and every undeclared field, is kept in ``rescued``, a JSON object,
    and named in ``rescued_fields``. A missing or null declared field is just NULL.
    """
    record = lambda kind: parse_body(StructType([StructField("data", ArrayType(MapType(StringType(), kind)))])).getField("data")
    values = F.posexplode(F.arrays_zip(record(StringType()).alias("text"), record(VariantType()).alias("value")))
    records = pages.select("fetch_id", "polled_at", values.alias("position", "r")).select(
        "fetch_id", "polled_at", "position", F.col("r.text").alias("text"), F.col("r.value").alias("value")
    )
    kind_of = lambda name: F.schema_of_variant(F.try_element_at("value", name))
    columns = []
    for field in RECORD.fields:
        text = F.try_element_at("text", F.lit(field.name))
        value = F.from_json(text, field.dataType) if isinstance(field.dataType, ArrayType) else text.try_cast(field.dataType)
        columns.append(F.when(kind_of(F.lit(field.name)).isin(*_FITTING[field.dataType]), value).alias(field.name))
    taken = F.create_map(*[x for f in RECORD.fields for x in (F.lit(f.name), F.array(*map(F.lit, (*_FITTING[f.dataType], "VOID"))))])
    fits = lambda name: F.coalesce(F.array_contains(F.try_element_at(taken, name), kind_of(name)), F.lit(False))
    rescued = F.array_sort(F.filter(F.map_keys("text"), lambda name: ~fits(name)))

    def written(name: Column) -> Column:
        quoted = F.regexp_extract(F.to_json(F.array(name)), r"(?s)^\[(.*)\]$", 1)
        # Numbers as they were read: a variant drops the zeros of 5.0.
        as_read = F.when(kind_of(name) != "STRING", F.try_element_at("text", name))
        return F.concat(quoted, F.lit(":"), F.coalesce(as_read, F.to_json(F.try_element_at("value", name))))

    return records.select(
        "fetch_id", "polled_at", F.col("position").cast("int"), *columns, rescued.alias("rescued_fields"), "text", "value"
    ).select(
        "fetch_id", "polled_at", "position", *[f.name for f in RECORD.fields], "rescued_fields",
        F.when(F.size("rescued_fields") > 0, F.concat(F.lit("{"), F.array_join(F.transform("rescued_fields", written), ","), F.lit("}"))).alias("rescued"),
    )


def stamp_snapshot(
    records: DataFrame, polled_at: str | datetime | Column = "polled_at", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Captured snapshot rows: ``id`` renamed to ``stream_id`` and the poll instant as ``timestamp``.

    ``polled_at`` is a column name, a Column, or one instant for the whole batch. ``keep`` names
    further columns of the records to carry along.
    """
    if isinstance(polled_at, str):
        instant = F.col(polled_at)
    elif isinstance(polled_at, datetime):
        instant = F.lit(polled_at)
    else:
        instant = polled_at
    return records.withColumnRenamed("id", "stream_id").withColumn("timestamp", instant).select(
        *[f.name for f in CAPTURED.fields], *keep
    )


def page_cursors(pages: DataFrame) -> DataFrame:
    """Per fetched page: its record count and the cursor of the next page (NULL on the last)."""
    body = parse_body(PAGE_BODY)
    return pages.select(
        "fetch_id",
        "polled_at",
        "page_no",
        F.coalesce(F.size(body.getField("data")), F.lit(0)).alias("records"),
        F.nullif(body.getField("pagination").getField("cursor"), F.lit("")).alias("cursor"),
    )


def capture(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pages to stamped snapshot rows, ready to land."""
    return stamp_snapshot(explode_pages(pages), keep=keep)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate record batches by column name; a column one side lacks is NULL there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def page_schema_drift(pages: DataFrame) -> DataFrame:
    """Record fields beyond the declared schema ('extra') or absent from records ('missing').

    ``records`` counts the records concerned, repeats included. A field that is
    present with a null value is present.
    """
    declared = F.array(*[F.lit(name) for name in DECLARED_RECORD_FIELDS])
    records = pages.select(F.explode(parse_body(_KEYED_BODY).getField("data")).alias("r"))
    keys = records.select(F.array_distinct(F.map_keys("r")).alias("keys"))
    flagged = keys.select(
        F.explode(
            F.concat(
                F.transform(F.array_except("keys", declared), lambda k: F.struct(k.alias("field"), F.lit("extra").alias("status"))),
                F.transform(F.array_except(declared, "keys"), lambda k: F.struct(k.alias("field"), F.lit("missing").alias("status"))),
            )
        ).alias("d")
    )
    return flagged.groupBy(F.col("d.field").alias("field"), F.col("d.status").alias("status")).agg(
        F.count(F.lit(1)).alias("records")
    )
