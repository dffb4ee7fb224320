"""String expressions: Unicode trimming, blank tests and small text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points (the characters Python's str.strip() and the
# Unicode standard treat as white space), written as a regex character class
# that both Java regex and RE2 accept.
WHITE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_TRIM_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def utrim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (no-break space included).

    Spark's ``trim`` removes only ASCII spaces, so a regex is used instead.
    Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def blank_to_empty(col: Column | str) -> Column:
    """Trimmed text with null turned into the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(utrim(c), F.lit(""))


def is_section_break(col_name: Column | str) -> Column:
    """True for a description row that ends the schema: blank name or a '#' header."""
    t = blank_to_empty(col_name)
    return (t == "") | t.startswith("#")


def none_text(col: Column | str, null_text: str = "None") -> Column:
    """The value, or ``null_text`` when it is null (as Python prints ``None``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(null_text))
