"""Message identity and JSON decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdsense.config import SEQ_STRIDE

CORRUPT = "_corrupt"


def message_seq(partition: str = "partition", offset: str = "offset") -> Column:
    """A message's position as one BIGINT: partition * 10^12 + offset.

    Rows equal in (topic, partition, offset) are one message, and each topic
    table holds one topic, so seq names the message.
    """
    return F.col(partition).cast("bigint") * F.lit(SEQ_STRIDE) + F.col(offset).cast("bigint")


def value_text(value: str = "value") -> Column:
    """The message body as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def as_read(schema: T.StructType) -> T.StructType:
    """The schema the JSON reader is given: text fields become VARIANT.

    Spark's reader turns any JSON value into text for a string field, so a
    number sent as ``"timestamp": 123`` would pass as the text "123". Read as
    a variant, the JSON type stays visible and ``strict_string`` can refuse
    it, as every other field of the wrong type is refused.
    """
    fields = [
        T.StructField(f.name, T.VariantType()) if isinstance(f.dataType, T.StringType) else f
        for f in schema.fields
    ]
    return T.StructType(fields)


def parse_json(text: Column, schema: T.StructType) -> Column:
    """Permissive ``from_json`` that keeps what parses and marks the rest.

    Returns a struct of ``report`` (the fields), ``whole`` and ``_corrupt``. A
    field of the wrong JSON type is null while the others keep their values,
    and the record's text lands in ``_corrupt``. The text is read as a member
    of an enclosing object with ``whole`` after it, which is only reached when
    the text is exactly one JSON value: what follows a report, or a second
    one, leaves ``whole`` null. Names match exactly; unknown fields are
    ignored. Text fields come back as variants (see ``as_read``). Strings such
    as "NaN" in a number field are of the wrong type too, and a bare NaN or
    text in single quotes is not JSON at all.
    """
    enclosing = T.StructType([
        T.StructField("report", as_read(schema)), T.StructField("whole", T.BooleanType()), T.StructField(CORRUPT, T.StringType()),
    ])
    return F.from_json(
        F.concat(F.lit('{"report":'), text, F.lit(',"whole":true}')),
        enclosing,
        {
            "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
            "allowNonNumericNumbers": "false", "allowSingleQuotes": "false",
        },
    )


def is_one_value(text: Column) -> Column:
    """Whether the text is one JSON value: not members that would pass as
    part of an object around it, nor several values."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def strict_string(variant: Column) -> Column:
    """The text of a JSON string; null for any other JSON type."""
    return F.when(
        F.schema_of_variant(variant) == F.lit("STRING"), F.variant_get(variant, "$", "string")
    )


def not_a_string(variant: Column) -> Column:
    """True when a text field holds a JSON value that is neither a string nor null."""
    return (
        variant.isNotNull()
        & ~F.is_variant_null(variant)
        & (F.schema_of_variant(variant) != F.lit("STRING"))
    )
