"""Strict parsing of strings into numbers and timestamps. Malformed input returns null and never raises.

Spark's casts are too permissive for financial data: they accept ``1d`` and ``Infinity`` as numbers and ``2024``
as a timestamp. These functions take and return SQL expression strings, so they also work inside SQL lambdas.
"""

_NUMBER_PATTERN = r"r'\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z'"
_INTEGER_PATTERN = r"r'\A-?\d{1,18}\z'"
_TIMESTAMP_PATTERN = r"r'\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z'"


def number_sql(text: str) -> str:
    """Build SQL that parses a finite decimal as a double, allowing a sign, an exponent and surrounding spaces."""
    double_expr = f"try_cast({text} AS double)"
    return f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} AND abs({double_expr}) < double('inf') THEN {double_expr} END"


def integer_sql(text: str) -> str:
    """Build SQL that parses a 64-bit integral value, such as ``2``, ``2.0`` or ``2e3``, as a bigint.

    A value is integral if rounding preserves its significant digits; a double is only reliable to 15 digits.
    This rarely needed check is wrapped in a lambda so that Spark interprets it. Including it in codegen for every
    integer field would make the generated code for a record too large for the JVM to JIT-compile.
    """
    abs_value = f"abs(try_cast({text} AS double))"
    rounded = f"CASE WHEN {abs_value} < 1 THEN 0 WHEN {abs_value} < 1e19 THEN try_cast({text} AS decimal(20, 0)) END"
    is_integral = (
        f"{_significant_digits('string(whole)')} = {_significant_digits(text)}"
    )
    return f"""
        CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS bigint)
             WHEN {text} RLIKE {_NUMBER_PATTERN}
             THEN try_cast(get(filter(array({rounded}), whole -> {is_integral}), 0) AS bigint) END"""


def time_sql(text: str) -> str:
    """Build SQL that parses an ISO 8601 date as a timestamp. Time, microseconds and offset (default UTC) are optional."""
    suffix = f"""
        CASE WHEN length({text}) = length('YYYY-MM-DD') THEN 'T00:00:00Z'
             WHEN endswith({text}, 'Z') OR substring({text}, -6, 1) IN ('+', '-') THEN ''
             ELSE 'Z' END"""
    return f"CASE WHEN {text} RLIKE {_TIMESTAMP_PATTERN} THEN try_cast({text} || {suffix} AS timestamp) END"


def parse_sql(text: str, sql_type: str) -> str:
    """Build SQL that parses ``text`` as a payment field type: string, bigint, double or timestamp."""
    parsers = {
        "string": str,
        "bigint": integer_sql,
        "double": number_sql,
        "timestamp": time_sql,
    }
    return parsers[sql_type](text)


def _significant_digits(number_text: str) -> str:
    return f"btrim(regexp_replace({number_text}, '[eE].*|[^0-9]', ''), '0')"
