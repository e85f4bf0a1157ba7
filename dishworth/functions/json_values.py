"""Strict JSON parsing and schema validation.

Values are stored as VARIANT, which, unlike `from_json`, preserves each value's JSON type. A schema
is a Spark data type whose non-nullable fields are required.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
)

# JSON types compatible with each Spark type, as the first four letters of their VARIANT type names
# (STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN). Numbers in string fields are treated as strings.
_COMPATIBLE_TYPE_PREFIXES = {
    StringType(): ("STRI", "BIGI", "DECI", "DOUB"),
    LongType(): ("BIGI",),
    BooleanType(): ("BOOL",),
}
_NULL = "VOID"

# Spark's parser limits string length, number length and nesting depth. Input below this size
# can't exceed any of those limits.
_LIMIT_CHECK_MIN_BYTES = 1000
_NO_LIMITS = {"maxStringLen": str(2**31 - 1)}
_MAX_DEPTH_PER_PARSE = 200
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_PLAIN_NUMBER = r"(?:0|-?[1-9]\d{0,18}+)(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def parse_object(text: Column) -> Column:
    """Parse text as a VARIANT; null unless it is exactly one JSON object within Spark's limits."""
    # Spark's parser ignores trailing content after the first value. To detect it, parse the text
    # as the first element of an array and require the second to be a sentinel it can't contain.
    sentinel = concat(lit("seal"), F.hex(xxhash64(text)))
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def unwrap(pair: Column) -> Column:
        has_sentinel = try_variant_get(pair, "$[1]", "string") == sentinel
        return when(has_sentinel, try_variant_get(pair, "$[0]", "variant"))

    return when(text.rlike(r"\A[ \t\r\n]*+\{"), transform(array(wrapped), unwrap)[0])


def parse_with_fallback(text: Column, parsed: Column, schema: StructType) -> Column:
    """Return `parsed`, falling back to Python for valid objects that exceed Spark's limits.

    Fallback results are pruned to the fields in `schema`.
    """

    @arrow_udf("string")
    def prune_json(texts: pa.Array) -> pa.Array:
        values = (text and _load_at_any_depth(text) for text in texts.to_pylist())
        records = [
            {"part": _prune_to_schema(x, schema)} if isinstance(x, dict) else None
            for x in values
        ]
        return pa.array(
            [record and json.dumps(record) for record in records], pa.string()
        )

    unparsed = when(
        parsed.isNull() & (octet_length(text) >= _LIMIT_CHECK_MIN_BYTES), text
    )
    return coalesce(
        parsed, from_json(prune_json(unparsed), "part variant", _NO_LIMITS).part
    )


def _load_at_any_depth(text: str) -> object:
    """Parse JSON of any nesting depth, returning None if it is malformed.

    Subtrees at the depth limit are validated and then replaced with empty arrays.
    """

    def load(fragment: str) -> object:
        return json.loads(
            fragment,
            parse_constant=int,
            parse_float=lambda digits: 0.5,
            parse_int=lambda digits: int(digits) if len(digits) <= 20 else 0.5,
        )

    stack, depth, offset = [[]], 0, 0
    try:
        for token in re.finditer(rf"{_STRING}?|([\[{{])|([\]}}])", text):
            depth += bool(token[1])
            if token.lastindex and depth > 0 and depth % _MAX_DEPTH_PER_PARSE == 0:
                boundary = token.start() if token[1] else token.end()
                stack[-1].append(text[offset:boundary])
                offset = boundary
                if token[1]:
                    stack.append([])
                else:
                    load("".join(stack.pop()))
                    stack[-1].append("[]")
            depth -= bool(token[2])
        return load("".join(stack[0]) + text[offset:]) if depth == 0 else None
    except ValueError:
        return None


def _prune_to_schema(value: object, schema: DataType) -> object:
    if isinstance(value, dict):
        fields = schema if isinstance(schema, StructType) else []
        return {
            f.name: _prune_to_schema(value[f.name], f.dataType)
            for f in fields
            if f.name in value
        }
    if isinstance(value, list):
        elements = value if isinstance(schema, ArrayType) else []
        return [_prune_to_schema(element, schema.elementType) for element in elements]
    return value


def quote_numbers(text: Column) -> Column:
    """Quote numbers whose formatting VARIANT would lose: all except short, plain integers.

    The quoted values are compatible with the same schema types, and malformed JSON stays malformed.
    """
    pattern = (
        rf'\G((?:{_STRING}|[^"\d-]++|{_PLAIN_NUMBER})*+)({_NUMBER})(?=\s*+[,\]}}])'
    )
    return regexp_replace(text, pattern, '$1"$2"')


def string_at(value: Column | str, path: str) -> Column:
    """Return the JSON string at `path`, or null if it is missing or has another type."""
    is_string = schema_of_variant(try_variant_get(value, path, "variant")) == "STRING"
    return when(is_string, try_variant_get(value, path, "string"))


def list_at(value: Column | str, path: str) -> Column:
    """Return the JSON array at `path`, or null if it is missing or has another type."""
    return try_variant_get(value, path, "array<variant>")


def first_schema_mismatch(column: str, schema: StructType) -> Column:
    """Return the JSON path of the first schema mismatch in a VARIANT column, or null if valid."""
    return expr(_build_mismatch_sql(f"`{column}`", "$", schema, required=True))


def schema_mismatch_per_element(column: str, schema: StructType) -> Column:
    """Return `first_schema_mismatch` for each element of a VARIANT array; null for non-arrays."""
    elements = f"try_variant_get(`{column}`, '$', 'array<variant>')"
    check = _build_mismatch_sql("element", "$", schema, required=True)
    return expr(f"transform({elements}, element -> {check})")


def _build_mismatch_sql(root: str, path: str, schema: DataType, required: bool) -> str:
    type_prefix = f"coalesce(left(schema_of_variant(try_variant_get({root}, '{path}')), 4), '{_NULL}')"
    if not isinstance(schema, (StructType, ArrayType)):
        allowed_prefixes = _COMPATIBLE_TYPE_PREFIXES[schema] + (
            () if required else (_NULL,)
        )
        return f"if({type_prefix} IN ({', '.join(map(repr, allowed_prefixes))}), NULL, '{path}')"

    if isinstance(schema, StructType):
        container = f"try_variant_get({root}, '{path}', 'struct<>')"
        checks = [
            _build_mismatch_sql(root, f"{path}.{f.name}", f.dataType, not f.nullable)
            for f in schema
        ]
        nested_check = f"coalesce({', '.join(checks)})"
    else:
        container = f"try_variant_get({root}, '{path}', 'array<variant>')"
        check = _build_mismatch_sql(
            "entry", "$", schema.elementType, not schema.containsNull
        )
        nested_check = (
            f"if(exists({container}, entry -> {check} IS NOT NULL), '{path}', NULL)"
        )
    otherwise = (
        f"'{path}'" if required else f"if({type_prefix} = '{_NULL}', NULL, '{path}')"
    )
    return f"if({container} IS NOT NULL, {nested_check}, {otherwise})"
