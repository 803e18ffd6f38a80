"""Record identity and JSON decoding of topic values.

A record is identified by (topic, part_no, record_offset). The stored feeds
and a replaying consumer can deliver the same record more than once; every
report counts it once. Copies are identical, so deduplication keeps any one.

Decoding happens before deduplication: the JSON parse is a narrow, per-row
step, and only the few fields a report needs (not the raw value, which can
be kilobytes) go through the deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtally.schemas import RECORD_KEY

#: Strict JSON: no single quotes, NaN, leading zeros or raw control characters.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
}


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record.

    Copies of a record are identical rows, and every column here is derived
    from the record alone, so a plain ``distinct`` over the (narrow) columns
    is the same as keeping one row per record key. It plans as a hash
    aggregation with map-side partial deduplication; keeping "any row per
    key" instead would need a sort-based aggregate over string buffers.
    """
    return df.distinct()


#: Field of the element that follows a parsed value; it holds the value's hash.
END_MARK = "end of value"


def sole_object(value: Column, kind: T.DataType) -> Column:
    """``value`` parsed as ``kind``, NULL unless it is exactly one JSON object.

    The value is read as the first element of an array that ends in an element
    with the value's own hash. Only if the parser finds these two elements has it
    read the value whole: a second object adds an element, and a value that closes
    the array itself hides the mark. ``kind`` must be able to hold ``END_MARK``.
    """
    mark = F.xxhash64(value).cast("string")
    text = F.concat(F.lit("["), value, F.lit(f'\n,{{"{END_MARK}":"'), mark, F.lit('"}]'))
    array = F.from_json(text, T.ArrayType(kind), JSON_OPTIONS)
    seen = F.try_variant_get(F.get(array, F.lit(1))[END_MARK], F.lit("$"), "string")
    return F.when((F.size(array) == 2) & (seen == mark), F.get(array, F.lit(0)))


def json_fields(value: Column, fields: list[str]) -> tuple[dict[str, Column], Column]:
    """Parse ``value`` as one JSON object and return (text of each field, ok flag).

    Fields are matched by exact, case-sensitive name. A JSON string comes back
    as is; a number, object or array as its JSON text; an absent or null field
    as NULL. ``ok`` is false for NULL, empty, cut-off or non-object values, and
    then every field is NULL.
    """
    found = sole_object(value, T.StructType([T.StructField(f, T.VariantType()) for f in [*fields, END_MARK]]))
    # Variants keep a number's digits; read as text it could turn into 1.0E-4.
    parsed = {f: F.try_variant_get(found[f], F.lit("$"), "string") for f in fields}
    return parsed, found.isNotNull()


#: JSON kinds by the type of a parsed value; all other types are numbers.
JSON_KINDS = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def json_entries(value: Column) -> Column:
    """Top-level fields of ``value`` as (key, value) pairs; NULL unless it is one JSON object."""
    return F.map_entries(sole_object(value, T.MapType(T.StringType(), T.VariantType())))


def json_kinds(entries: Column) -> Column:
    """Name and JSON kind of every field in ``entries`` (see ``json_entries``), sorted.

    Kinds are 'string', 'number', 'boolean', 'object', 'array' and 'null'. Of a
    field that is named twice the last value counts. ``entries`` is used several
    times, so it should be a column that an earlier step has made.
    """
    names = entries["key"]
    last = F.filter(entries, lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
    once = F.when(F.size(F.array_distinct(names)) == F.size(names), entries).otherwise(last)
    kinds = F.create_map(*[F.lit(text) for pair in JSON_KINDS.items() for text in pair])

    def kind(v: Column) -> Column:
        held = F.substring_index(F.schema_of_variant(v), "<", 1)  # without what an object or array holds
        return F.when(v.isNull(), F.lit("null")).otherwise(F.coalesce(F.try_element_at(kinds, held), F.lit("number")))

    return F.array_sort(F.transform(once, lambda e: F.struct(e["key"].alias("field"), kind(e["value"]).alias("kind"))))


def field_profile(feed: DataFrame) -> DataFrame:
    """How many records of each topic have a field with a kind of value, and when they were first and last seen.

    Records with the same fields and kinds are counted together first, so that
    only one row for each such form is taken apart, however many records there are.
    Values that are no object drop out last: a filter on forms would move below the
    parsing and repeat it for every record.
    """
    parsed = feed.select(*RECORD_KEY, "record_ts", json_entries(F.col("value")).alias("entries"))
    forms = distinct_records(parsed.select(*RECORD_KEY, "record_ts", json_kinds(F.col("entries")).alias("form")))
    counted = forms.groupBy("topic", "form").agg(
        F.count(F.lit(1)).alias("records"), F.min("record_ts").alias("first_seen"), F.max("record_ts").alias("last_seen"))
    return counted.select("topic", F.explode_outer("form").alias("f"), "records", "first_seen", "last_seen") \
        .where(F.col("f").isNotNull()).groupBy("topic", "f.field", "f.kind").agg(
            F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def decode_json(df: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Add ``ok`` and one text column per JSON field, NULL when ``ok`` is false.

    The fields pass a generator that gives one row for each record. Filters and columns
    made from them stay above it; merged with the parsing, each would parse the value again.
    """
    parsed, ok = json_fields(F.col("value"), fields)
    read = df.select("*", F.struct(ok.alias("ok"), *[parsed[f].alias(f) for f in fields]).alias("_read"))
    return read.select(*(keep if keep is not None else df.columns), F.inline(F.array("_read")))


def first_reason(*checks: tuple[Column, str], default: str) -> Column:
    """The label of the first check that holds, else ``default``."""
    expr = None
    for cond, label in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
