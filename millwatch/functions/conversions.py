"""SQL expressions that cast message fields from strings. Surrounding whitespace is ignored; failed casts return null.

* Integers must use plain decimal notation and fit in 32 bits. Fractions are truncated toward zero.
* Doubles may have an exponent, or be NaN or Infinity.
* Booleans are true, t, yes, y, 1 or false, f, no, n, 0 (case-insensitive).
* Timestamps are ISO 8601 calendar dates and times, separated by T or a space, with optional dashes and colons, and
  a period or comma before fractional seconds. The offset defaults to UTC in any session, and the time to midnight.

Formats are validated first because Spark's casts are more lenient, accepting "1d" as a double or "2025" as a timestamp.
"""

from __future__ import annotations

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
_ALT_TIMESTAMP_PATTERN = rf"\d{{4}}-\d\d-\d\d|\d{{4}}(-\d\d-|\d\d)\d\d[T ]\d\d:?\d\d(:?\d\d([.,]\d+)?)?{_UTC_OFFSET_PATTERN}?"

# (pattern, replacement) pairs that normalize alternate formats by filling in the time, seconds, separators and offset.
_TIMESTAMP_NORMALIZATION_RULES = (
    (r"^\s*([\d-]+)\s*$", "$1T0000"),
    (r"(\d[T ]\d\d:?\d\d)(?![:\d])", "$1:00"),
    (r"(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d):?(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (",", "."),
    (r"(T[\d:.]+)\s*$", "$1Z"),
)


def build_cast_expr(expr: str, to_type: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``to_type``."""

    def matches(pattern: str) -> str:
        return rf"{expr} RLIKE r'^\s*({pattern})\s*$'"

    normalized_timestamp = expr
    for pattern, replacement in _TIMESTAMP_NORMALIZATION_RULES:
        normalized_timestamp = (
            f"regexp_replace({normalized_timestamp}, r'{pattern}', '{replacement}')"
        )

    cast_inputs = {
        "string": expr,
        "boolean": expr,
        "int": rf"""
            CASE WHEN NOT contains({expr}, '.') THEN {expr}
                 WHEN {matches(_DECIMAL_PATTERN)} THEN substring_index(regexp_replace({expr}, r'(?<!\d)\.', '0.'), '.', 1)
            END""",
        "double": f"CASE WHEN {matches(_DECIMAL_PATTERN + '([eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(inity)?)')} THEN {expr} END",
        "timestamp": f"""
            CASE WHEN {matches(_TIMESTAMP_PATTERN + _UTC_OFFSET_PATTERN)} THEN {expr}
                 WHEN {matches(_TIMESTAMP_PATTERN)} THEN {expr} || 'Z'
                 WHEN {matches(_ALT_TIMESTAMP_PATTERN)} THEN {normalized_timestamp}
            END""",
    }
    return f"try_cast({cast_inputs[to_type]} AS {to_type})"
