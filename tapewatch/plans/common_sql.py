"""DuckDB SQL expressions for parsing numbers, prices and JSON, shared by the other ``*_sql`` modules."""


def number(text: str, padding: str = " ") -> str:
    """Build SQL that parses ASCII decimal text as a finite double, or yields null if it is invalid."""
    pattern = rf"{padding}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{padding}*"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def price(value: str) -> str:
    """Build SQL that casts a double or numeric string to a decimal, rounded half up to eight places."""
    return f"try_cast(round(try_cast(trim({value}::VARCHAR) AS DECIMAL(38, 24)), 8) AS DECIMAL(20, 8))"


def strict_json_sql(text: str) -> str:
    """Build SQL that parses strict JSON or yields null. By default, DuckDB accepts trailing commas, NaN and Infinity."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, ',\s*[\]}}]|nan|inf', 'i')"
    return (
        f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text}::JSON END"
    )
