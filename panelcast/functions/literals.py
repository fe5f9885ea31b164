"""Format Python values as Spark SQL literals."""

import math
import re
from collections.abc import Iterable

INFINITY = "double('inf')"

_PLAIN_TEXT_PATTERN = re.compile(r"[\w .:-]*")


def double(value: float | None) -> str:
    """Format a number as an exact DOUBLE literal; a bare ``0.7`` would be parsed as DECIMAL."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Format a string literal. Strings with special characters are hex-encoded to be safe under any parser setting."""
    return (
        f"'{value}'"
        if _PLAIN_TEXT_PATTERN.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def texts(values: Iterable[str]) -> str:
    """Format strings as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(text, values))
