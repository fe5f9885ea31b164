"""Safe arithmetic expressions that never raise or produce NaN. Missing values are always represented as null."""

from panelcast.functions.literals import INFINITY


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return f"abs({value}) < {INFINITY}"


def is_infinite(value: str) -> str:
    return f"abs({value}) = {INFINITY}"


def finite(value: str, otherwise: str = "NULL") -> str:
    """Replace null, NaN and infinite values with ``otherwise``."""
    return f"if({is_finite(value)}, {value}, {otherwise})"


def or_zero(value: str) -> str:
    return f"coalesce({value}, 0)"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip a value to the given bounds. Null values stay null and null bounds are ignored."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def smoothed_ratio(value: str, baseline: str) -> str:
    """Divide by ``baseline + 1`` to handle zero counts. Return null if that denominator is 0."""
    return f"try_divide({value}, {baseline} + 1D)"


def relative_change(current: str, previous: str) -> str:
    """Compute the fractional change from ``previous``: signed infinity for a change from 0, and 0 if undefined."""
    return (
        f"CASE WHEN {previous} <> 0 THEN {or_zero(f'try_divide({current}, {previous}) - 1')} "
        f"WHEN {previous} = 0 AND {current} <> 0 THEN signum({current}) * {INFINITY} ELSE 0D END"
    )


def round_for_ranking(value: str) -> str:
    """Round off floating-point error caused by summation order, so mathematically equal values rank as ties."""
    return f"round({value}, 10)"
