"""Text cleaning expressions used by intake, search and the ledger."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any kind of white space: ASCII controls, Unicode separators and the BOM.
_WS = r"[\s\p{Z}\x{FEFF}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; inner spacing stays."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_to_null(col: Column | str) -> Column:
    """Trim, then turn an empty result into NULL."""
    return F.nullif(trim_ws(col), F.lit(""))


def empty_to_null(col: Column | str) -> Column:
    """Turn an empty string into NULL without trimming."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(""))


# Characters the directory search keeps: ASCII letters and digits, '_', '-',
# '@', '+', space and the Latin-1 Supplement / Latin Extended-A letters
# U+00C0 to U+017F. Everything else is deleted before matching.
_SEARCH_DROP = re.compile(r"[^a-zA-Z0-9_\-@+ À-ſ]")


def clean_search_text(query: str | None) -> str:
    """Clean a free-text search parameter (a parameter string, not table data)."""
    if query is None:
        return ""
    return _SEARCH_DROP.sub("", query).strip(" ")


def contains_like(col: Column | str, cleaned: str) -> Column:
    """Case-insensitive substring match where '_' matches any one character.

    NULL never matches. ``cleaned`` must come from ``clean_search_text``, so it
    holds no '%' or backslash.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.ilike(f"%{cleaned}%"), F.lit(False))
