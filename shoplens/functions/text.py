"""Text cleaning rules for raw event fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): space, no-break space,
# ogham space mark, en quad through hair space (U+2000-U+200A), narrow
# no-break space, medium mathematical space and ideographic space.  Tabs and
# line breaks are not space separators and are kept.
SPACE_SEPARATORS = "".join(
    chr(c) for c in (0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000)
)


def unicode_trim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators, not tabs.

    A character-set trim, which is much cheaper per row than a regular
    expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(SPACE_SEPARATORS))


def blank_to_null(c: Column | str) -> Column:
    """Turn the empty string into NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))
