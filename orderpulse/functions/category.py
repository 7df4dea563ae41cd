"""Category normalisation: free-text spellings to canonical names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends: the Unicode White_Space property plus the four
# information separators U+001C..U+001F, matching a Python ``str.strip()``.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# Upper-cased spellings and the canonical category each one stands for.
CATEGORY_ALIASES = {
    "ELECTRONICS": "Electronics",
    "ELECT.": "Electronics",
    "ELEC": "Electronics",
    "APPAREL": "Apparel",
    "APP": "Apparel",
    "BEAUTY": "Beauty",
    "BEAUTY PRODUCTS": "Beauty",
    "SPORTS": "Sports",
    "SPORT": "Sports",
}

UNKNOWN_CATEGORY = "Unknown"

# Split point after every non-letter: each piece then starts a "word" for title-casing.
_WORD_START = r"(?<=\P{L})"


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines included)."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def title_case(col: Column) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower-case every other letter."""
    pieces = F.split(col, _WORD_START, -1)
    titled = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(titled, "")


def normalize_category(col: Column | str) -> Column:
    """Canonical category for a raw value.

    NULL or empty gives ``Unknown``. Otherwise the value is stripped and upper-cased with
    full Unicode case mapping; a known alias maps to its category and anything else is
    title-cased from its upper-cased form (``home-garden`` -> ``Home-Garden``). A value of
    white space only therefore gives the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    upper = F.upper(strip_white_space(c))
    aliases = F.create_map(*[F.lit(x) for pair in CATEGORY_ALIASES.items() for x in pair])
    return F.when(c.isNull() | (c == F.lit("")), F.lit(UNKNOWN_CATEGORY)).otherwise(
        F.coalesce(F.try_element_at(aliases, upper), title_case(upper))
    )


def normalize_category_sql(arg: str) -> str:
    """The same rule as a SQL expression over the argument named ``arg``."""
    upper = f"upper(regexp_replace({arg}, '{_sql_escape(STRIP_PATTERN)}', ''))"
    cases = " ".join(
        f"WHEN '{_sql_escape(spelling)}' THEN '{canonical}'" for spelling, canonical in CATEGORY_ALIASES.items()
    )
    titled = (
        f"array_join(transform(split(u, '{_sql_escape(_WORD_START)}', -1), "
        "p -> concat(upper(substring(p, 1, 1)), lower(substring(p, 2)))), '')"
    )
    # ``u`` is bound by a one-element transform so the upper-cased value is computed once.
    return (
        f"CASE WHEN {arg} IS NULL OR {arg} = '' THEN '{UNKNOWN_CATEGORY}' ELSE "
        f"element_at(transform(array({upper}), u -> CASE u {cases} ELSE {titled} END), 1) END"
    )


def _sql_escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
