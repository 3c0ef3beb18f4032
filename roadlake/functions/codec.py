"""Message codecs: bytes <-> text <-> typed records, ids, timestamps and positions.

Everything here returns a ``Column`` built from Spark built-ins, so it runs inside the
JVM on tables and streams alike.  Timestamp text assumes a UTC session clock
(see ``roadlake.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options for decoding payloads: permissive parsing, zone-less times read as UTC.
DECODE_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC"}

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text.  A plain cast never raises on bad bytes."""
    return _col(value).cast("string")


def decode_json(text: Column | str, schema: T.StructType | str) -> Column:
    """Permissive typed JSON decode of one object.

    Keys match case exactly, unknown keys are ignored, a missing or mistyped field is
    null, the last of repeated keys wins, only the first of glued objects counts, and
    broken or non-object text gives an all-null record.  Zone-less ISO-8601 times are
    UTC, offsets are applied and JSON numbers are epoch seconds.
    """
    return F.from_json(_col(text), schema, DECODE_OPTIONS)


def json_object_map(text: Column | str) -> Column:
    """The payload as ``map<string, variant>`` when it is exactly one JSON object, else null.

    Surrounding white space is allowed; empty text, arrays, scalars, ``null``,
    truncated text and glued objects give null.  Repeated keys are all kept.
    """
    # The mark behind the payload is read as a second element only if the first ends where the payload does.
    wrapped = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',{"#end":0}]')),
                          "array<map<string,variant>>")
    whole = (F.size(wrapped) == 2) & F.map_contains_key(F.get(wrapped, 1), "#end")
    return F.when(whole, F.get(wrapped, 0))


def iso_timestamp(ts: Column | str) -> Column:
    """Zone-less ISO-8601 text: six fraction digits, or none on a whole second."""
    ts = _col(ts)
    whole = (F.unix_micros(ts) % 1_000_000) == 0
    return F.when(whole, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def pack_location(lat: Column | str, lon: Column | str) -> Column:
    """``[lat, lon]`` as an array of doubles, latitude first; null if either is null."""
    lat, lon = _col(lat), _col(lon)
    return F.when(lat.isNotNull() & lon.isNotNull(), F.array(lat.cast("double"), lon.cast("double")))


def unpack_location(location: Column | str) -> tuple[Column, Column]:
    """Typed (latitude, longitude) from location text, never failing on bad shapes.

    Each coordinate is the array element at that position when the text is a JSON
    array and the element is a number; anything else gives null for that coordinate.
    """
    arr = F.from_json(_col(location), "array<variant>")

    def element(i: int) -> Column:
        e = F.get(arr, i)
        return F.when(F.schema_of_variant(e).rlike(_NUMERIC_VARIANT),
                      F.try_variant_get(e, "$", "double"))

    return element(0), element(1)


def record_id(name: Column | str, device: Column | str, seq: Column | str) -> Column:
    """Deterministic UUID-shaped id: MD5 of ``name:device:seq`` in 8-4-4-4-12 groups.

    ``name`` is a literal namespace (a topic or ``incident``) or a Column.
    """
    name_col = F.lit(name) if isinstance(name, str) else name
    digest = F.md5(F.concat(name_col, F.lit(":"), _col(device), F.lit(":"),
                            _col(seq).cast("string")))
    return F.when(digest.isNotNull(),
                  F.concat_ws("-", digest.substr(1, 8), digest.substr(9, 4), digest.substr(13, 4),
                              digest.substr(17, 4), digest.substr(21, 12)))


def _json_string(c: Column) -> Column:
    # to_json of a one-field struct escapes the text per JSON; strip the '{"v":' wrapper.
    wrapped = F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})
    return wrapped.substr(F.lit(6), F.length(wrapped) - 6)


def _json_double(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))


def json_value(c: Column, dtype: T.DataType) -> Column:
    """JSON text of one value of type ``dtype``; nulls become ``null``.

    Doubles use the shortest round-trip text (integral ones keep ``.0``) and NaN is the
    bare token ``NaN``; timestamps are zone-less ISO-8601 text; strings are escaped.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _json_double(c.cast("double"))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.coalesce(c.cast("string"), F.lit("null"))
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNull(), F.lit("null")).when(c, F.lit("true")).otherwise(F.lit("false"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.coalesce(F.concat(F.lit('"'), iso_timestamp(c), F.lit('"')), F.lit("null"))
    if isinstance(dtype, T.ArrayType):
        items = F.transform(c, lambda e: json_value(e, dtype.elementType))
        return F.coalesce(F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")), F.lit("null"))
    if isinstance(dtype, T.StringType):
        return _json_string(c)
    return F.to_json(F.struct(c.alias("v")), {"ignoreNullFields": "false"})


def json_object(fields: list[tuple[str, Column, T.DataType]]) -> Column:
    """One JSON object from ``(key, column, type)`` triples, keys in the given order."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, c, dtype) in enumerate(fields):
        parts.append(F.lit(("," if i else "") + '"' + key + '":'))
        parts.append(json_value(c, dtype))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def json_of(df: DataFrame, columns: list[str] | None = None) -> Column:
    """JSON object text of ``columns`` of ``df`` (all by default), in that order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = columns or df.columns
    return json_object([(n, F.col(n), types[n]) for n in names])


def encode_json(text: Column) -> Column:
    """UTF-8 bytes of JSON text, ready to be a message value."""
    return F.encode(text, "UTF-8")


def key_bytes(c: Column | str) -> Column:
    """A message key: the value as plain text, then UTF-8 bytes."""
    return F.encode(_col(c).cast("string"), "UTF-8")
