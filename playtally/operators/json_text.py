"""Strict JSON parsing."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from playtally.schemas import STRING, build_struct

_SENTINEL = f"s{token_hex(6)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: DataType
) -> DataFrame:
    """Parse ``text`` into ``output_col``; null unless it is one complete value matching ``schema``.

    By default, ``from_json`` ignores trailing content, reads an object as a single-element array,
    and returns partial results for truncated input. Wrapping the text in an envelope that must be
    fully parsed turns all of these into failures. The envelope is a map, so injected entries are
    detected, and it ends with a random sentinel key that the input cannot forge.
    """
    payload_type = MapType(STRING, ArrayType(schema))
    envelope_schema = build_struct(**{_SENTINEL: payload_type}, unreadable=STRING)
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"":['), text, lit(f'],"{_SENTINEL}":[]}}}}')
    )
    # The generator blocks predicate pushdown, so each value is parsed once, not once per filter.
    parsed = explode(array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)))
    payload = col("_envelope")[_SENTINEL]
    is_valid = (
        isnull("_envelope.unreadable")
        & (size(payload) == 2)
        & payload[_SENTINEL].isNotNull()
        & (size(payload[""]) == 1)
    )
    return (
        df.withColumn("_envelope", parsed)
        .withColumn(output_col, when(is_valid, get(payload[""], 0)))
        .drop("_envelope")
    )
