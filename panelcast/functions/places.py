"""Composite key that identifies a reporting location."""

from panelcast.columns import COUNTRY

MISSING_LABEL = "nan"


def label(value: str) -> str:
    """Fill null categories with a placeholder label so they can be grouped and encoded like any other."""
    return f"coalesce({value}, '{MISSING_LABEL}')"


def build_location_key(
    country: str = COUNTRY, province: str = "adm_1_name", district: str = "adm_2_name"
) -> str:
    """Concatenate the three admin levels with underscores. Levels below the reporting level are empty: ``BGD__``."""
    return f"concat({label(country)}, '_', coalesce({province}, ''), '_', coalesce({district}, ''))"
