"""Message payload decoding and JSON (de)serialisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def decode_payload(value: Column | str) -> Column:
    """Message bytes as UTF-8 text."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def parse_json(text: Column, schema: StructType) -> Column:
    """Parse JSON text against a declared schema.

    Fields whose JSON type does not fit (a quoted number for an integer, a
    fraction for an integer) become NULL on their own; text that is not JSON
    gives NULL in every field.
    """
    return F.from_json(text, schema)


def is_json_object(text: Column) -> Column:
    """True when the text is one valid JSON object; false for NULL, junk or other JSON."""
    return F.coalesce(F.json_object_keys(text).isNotNull(), F.lit(False))


def json_type(text: Column, path: str) -> Column:
    """The JSON type at ``path`` (``STRING``, ``BIGINT``, ``NULL``...), NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), path, "variant"))


def row_to_json(*cols: Column | str, keep_nulls: bool = False) -> Column:
    """Serialise columns as one JSON object; NULL fields are omitted unless ``keep_nulls``."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*cols), options)
