"""SQL expressions for strict number parsing and rounding."""

from __future__ import annotations

FLOAT32_MAX = 3.4028234663852886e38


def whole_number(column: str) -> str:
    """Parse 1 to 18 digits as a bigint, else null. Never casts through a double, so IDs keep full precision."""
    return (
        rf"CASE WHEN {column} RLIKE r'^\d{{1,18}}\z' THEN cast({column} AS bigint) END"
    )


def parse_integer(column: str, data_type: str) -> str:
    """Parse 1 to 18 digits with an optional minus sign as `data_type`; null if malformed or on overflow."""
    return rf"CASE WHEN {column} RLIKE r'^-?\d{{1,18}}\z' THEN try_cast({column} AS {data_type}) END"


def decimal_number(column: str) -> str:
    """Parse a decimal string with optional sign and exponent as a double, else null (e.g. for `NaN` and `1,5`)."""
    pattern = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
    return f"CASE WHEN {column} RLIKE r'{pattern}' THEN cast({column} AS double) END"


def null_if_outside_float32(column: str) -> str:
    """Replace NaN and values that overflow float32, the type used in the shards, with null."""
    return f"CASE WHEN abs({column}) <= {FLOAT32_MAX!r}D THEN {column} END"


def floor_to_decade(column: str) -> str:
    """Round the value down to a multiple of ten."""
    return f"int(floor(({column}) / 10) * 10)"
