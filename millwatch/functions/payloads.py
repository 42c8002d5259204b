"""JSON payload parsing.

Fields are cast from their raw text, quoted or not: ``"7"`` and ``7.9`` both become the integer 7, and
firmware ``2.10`` stays distinct from ``2.1``. Extracting raw text costs several times as much as a plain
``from_json``, so every payload takes that fast path first and only the few ambiguous ones are reparsed.

Each function takes a payload column name and returns a single-element array for ``inline`` or ``explode``.
Spark does not push predicates through these generators, so it cannot duplicate the parse in downstream filters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwatch.functions.conversions import build_cast_expr
from millwatch.schemas import Field

# Field conversion outcomes: absent or null, cast failed, or cast succeeded.
MISSING, FAILED, CONVERTED = OUTCOMES = ("missing", "failed", "converted")

# Spark populates this field when it cannot fully parse a record.
_CORRUPT_RECORD_COLUMN = "_unreadable"
_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"

# Matches the end of a key followed by an unquoted non-integer number. A quote between a word character
# and a colon can only close a key, so the pattern never matches inside a string.
_UNQUOTED_NUMBER_PATTERN = r"""("(?<=\w")\s*:\s*)(NaN|-?Infinity|-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?)"""

# Matches Spark's formatting of such a number when read as a string, after a round trip through a double.
_REFORMATTED_NUMBER_PATTERN = r'^(-?\d+\.\d+(E-?\d+)?|"(NaN|-?Infinity)")$'

# Maps each field name of a parsed object to its SQL expression.
_Fields = Mapping[str, str]


def parse_field_values(payload_col: str, fields: Sequence[Field]) -> Column:
    """Return the typed fields and ``is_object``, which is true if the payload starts with a complete JSON object."""
    return _read_fields(
        payload_col,
        fields,
        lambda raw_exprs, typed_exprs: [
            f"{sql} AS `{name}`" for name, sql in typed_exprs.items()
        ],
    )


def validate_fields(payload_col: str, fields: Sequence[Field], sender: Field) -> Column:
    """Return ``is_object``, the ``sender`` value, and an ``outcomes`` array with one of ``OUTCOMES`` per field."""

    def build_columns(raw_exprs: _Fields, typed_exprs: _Fields) -> list[str]:
        outcomes = [
            f"nvl2({raw_exprs[field.name]}, nvl2({typed_exprs[field.name]}, '{CONVERTED}', '{FAILED}'), '{MISSING}')"
            for field in fields
        ]
        return [
            f"{typed_exprs[sender.name]} AS `{sender.name}`",
            f"array({', '.join(outcomes)}) AS outcomes",
        ]

    return _read_fields(payload_col, [sender, *fields], build_columns)


def extract_key_layout(payload_col: str, label_key: str) -> Column:
    """Extract the top-level ``keys``, an ``is_null`` flag for each value, and the raw text value of ``label_key``.

    Keys are in reverse order, so the first listed duplicate takes precedence. They are null for non-object payloads.
    """
    json_expr = _decode_utf8(payload_col)
    parsed_label = f"get(reverse(map_values(entries)), int(array_position(reverse(map_keys(entries)), '{label_key}')) - 1)"
    raw_label = (
        f"{_parse_json(_quote_numbers(json_expr), {label_key: 'string'})}.`{label_key}`"
    )
    return F.expr(
        f"""
        transform(array(from_json({json_expr}, 'map<string, string>', {_JSON_OPTIONS})), entries -> struct(
            if({parsed_label} RLIKE r'{_REFORMATTED_NUMBER_PATTERN}', {raw_label}, {parsed_label}) AS `{label_key}`,
            reverse(map_keys(entries)) AS keys,
            reverse(transform(map_values(entries), entry -> entry IS NULL)) AS is_null))"""
    )


def _read_fields(
    payload_col: str,
    fields: Sequence[Field],
    build_columns: Callable[[_Fields, _Fields], list[str]],
) -> Column:
    """Return ``is_object`` and the columns that ``build_columns`` derives from the raw and typed field expressions."""
    json_expr = _decode_utf8(payload_col)
    fast_path_types = {
        field.name: "string" if field.type == "timestamp" else field.type
        for field in fields
    }
    string_types = dict.fromkeys(fast_path_types, "string")

    def build_struct(parsed: str, types: Mapping[str, str]) -> str:
        raw_exprs = {name: f"{parsed}.`{name}`" for name in types}
        cast_exprs = {
            field.name: build_cast_expr(raw_exprs[field.name], field.type)
            for field in fields
            if field.type != types[field.name]
        }
        is_object = f"{parsed} IS NOT NULL AND {parsed}.{_CORRUPT_RECORD_COLUMN} IS NULL AS is_object"
        return f"struct({', '.join([is_object, *build_columns(raw_exprs, raw_exprs | cast_exprs)])})"

    # Digits, minus signs and quotes all sort before ':', so the comparison skips the regex for most strings.
    string_exprs = [
        f"_plain.`{field.name}`" for field in fields if field.type == "string"
    ]
    reformat_checks = [
        f"{expr} < ':' AND {expr} RLIKE r'{_REFORMATTED_NUMBER_PATTERN}'"
        for expr in string_exprs
    ]
    return F.expr(f"""
        transform(array({_parse_json(json_expr, fast_path_types)}), _plain ->
            CASE WHEN {" OR ".join([f"_plain.{_CORRUPT_RECORD_COLUMN} IS NOT NULL", *reformat_checks])}
                 THEN transform(array({_parse_json(_quote_numbers(json_expr), string_types)}), _verbatim ->
                          {build_struct("_verbatim", string_types)})[0]
                 ELSE {build_struct("_plain", fast_path_types)}
            END)""")


def _decode_utf8(payload_col: str) -> str:
    """Build SQL that decodes the payload as UTF-8, truncating at the first invalid byte.

    An invalid byte inside an object makes it malformed, while invalid bytes after a complete object are ignored.
    """
    string_expr = f"string(`{payload_col}`)"
    valid_prefix = rf"substring_index(make_valid_utf8(replace({string_expr}, '\ufffd', r'\ufffd')), '\ufffd', 1)"
    return f"coalesce(try_validate_utf8({string_expr}), {valid_prefix})"


def _parse_json(json_expr: str, types: Mapping[str, str]) -> str:
    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in {**types, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    return f"from_json({json_expr}, '{schema}', {_JSON_OPTIONS})"


def _quote_numbers(json_expr: str) -> str:
    return f"""regexp_replace({json_expr}, r'{_UNQUOTED_NUMBER_PATTERN}', '$1"$2"')"""
