"""Display formatting for the dashboard ticker."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_number, lit, rpad, when

from tickbars.functions.columns import ColumnOrName, as_column

NO_DATA = "No Data"


def price_text(price: ColumnOrName) -> Column:
    """Format a price with thousands separators and two decimal places, e.g. ``12,345.60``."""
    return coalesce(format_number(as_column(price).cast("double"), 2), lit(NO_DATA))


def time_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, appending six-digit microseconds if they are nonzero."""
    text = as_column(timestamp).cast("string")
    padded = when(
        text.contains("."), rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    )
    return coalesce(padded, text, lit(NO_DATA))
