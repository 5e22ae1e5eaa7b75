"""Text normalization for comparing tickers, exchange codes and company names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Convert to uppercase and trim leading and trailing spaces. Tabs are preserved."""
    return F.upper(F.trim(text))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def company_key(name: Column | str = "name", ticker: Column | str = "symbol") -> Column:
    """Return the normalized key that identifies a company across listings: its name, falling back to its ticker."""
    return normalize_text(F.coalesce(name, ticker))
