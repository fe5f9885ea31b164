"""Calendar, season and reporting period features derived from dates."""

from collections.abc import Sequence

from panelcast.functions.numeric import flag

# Month numbers of the rainy season, June to October.
RAINY_MONTHS = (6, 7, 8, 9, 10)


def calendar_parts(date: str) -> dict[str, str]:
    return {
        "year": f"year({date})",
        "month": f"month({date})",
        "day": f"day({date})",
        "day_of_year": f"dayofyear({date})",
        "quarter": f"quarter({date})",
        "week": f"weekofyear({date})",
    }


def weekday_flags(date: str) -> dict[str, str]:
    """Return the day of week (Monday is 0) and a weekend flag, which is 0 for null dates."""
    return {
        "day_of_week": f"weekday({date})",
        "is_weekend": flag(f"weekday({date}) >= 5"),
    }


def season_flags(
    date: str, rainy_months: Sequence[int] = RAINY_MONTHS
) -> dict[str, str]:
    """Return the rainy and dry season flags. Null dates are flagged as dry season."""
    is_rainy = flag(f"month({date}) IN ({', '.join(map(str, rainy_months))})")
    return {"is_rainy_season": is_rainy, "is_dry_season": f"1 - {is_rainy}"}


def cyclical(name: str, value: str, period: int) -> dict[str, str]:
    """Encode a periodic value as sine and cosine, so the end of a cycle is adjacent to its start."""
    return {
        f"{name}_{trig_fn}": f"{trig_fn}(2 * pi() * {value} / {period})"
        for trig_fn in ("sin", "cos")
    }


def period_length(start: str, end: str) -> str:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return f"(datediff({end}, {start}) + 1)"


def daily_rate(count: str, period_days: str, extra_days: int = 1) -> str:
    """Compute cases per day. The default extra day avoids division by zero, but means a week is divided by 8."""
    return f"try_divide({count}, {period_days} + {extra_days})"


def period_features(start: str, end: str, count: str) -> dict[str, str]:
    """Return all features derived from a single report's period and case count."""
    period_days = period_length(start, end)
    return {
        **calendar_parts(start),
        **weekday_flags(start),
        "period_length": period_days,
        **season_flags(start),
        **cyclical("month", f"month({start})", 12),
        **cyclical("day_of_year", f"dayofyear({start})", 365),
        "cases_per_day": daily_rate(count, period_days),
    }


def date_sort_key_nulls_last(date: str) -> str:
    """Return an integer sort key that orders null dates last."""
    return f"coalesce(unix_date({date}), {2**31 - 1})"


def ceil_to_day_number(timestamp: str) -> str:
    """Return the epoch day of the first midnight at or after a TIMESTAMP_NTZ value."""
    day = f"CAST({timestamp} AS DATE)"
    return f"unix_date({day}) + {flag(f'{timestamp} > CAST({day} AS TIMESTAMP_NTZ)')}"
