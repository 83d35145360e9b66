"""Text cleaning for dimension values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label prefix that some clients put in front of a content style name.
STYLE_LABEL = "Style Name:"
# Characters trimmed from both ends of a style name: space, tab and newline.
STYLE_PADDING = " \t\n"
# Cleaned style values that mean "no style".
NO_STYLE = ("", "(none)", "(empty)")


def clean_style(col: Column) -> Column:
    """Remove every style label, trim padding, and map "no style" values to NULL."""
    stripped = F.btrim(F.replace(col, F.lit(STYLE_LABEL), F.lit("")), F.lit(STYLE_PADDING))
    return F.when(~stripped.isin(*NO_STYLE), stripped)


def contains_ignore_case(col: Column, text: str) -> Column:
    """Case-insensitive substring test; an empty text matches every non-NULL value."""
    return F.lower(col).contains(text.lower())
