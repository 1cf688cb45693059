"""Text normalisation of product names.

All functions are native column expressions (regex and translate), so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points: what counts as white space at the ends of a name.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# The limited accent fold of the keyword rules: these letters only, nothing else.
PADDED_FOLD_FROM = "áéíóúüñ"
PADDED_FOLD_TO = "aeiouun"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends, keeping inner spacing."""
    return F.regexp_replace(c, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def squash_ws(c: Column) -> Column:
    """Turn every run of Unicode white space into one plain space."""
    return F.regexp_replace(c, f"[{WHITESPACE_CLASS}]+", " ")


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed letters and the base letter left after canonical decomposition.

    Built from the Unicode database: every BMP character whose canonical decomposition is
    one base character followed only by combining marks maps to that base character.
    """
    src, dst = [], []
    for cp in range(0xC0, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(x for x in nfd if unicodedata.category(x) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def drop_accents(c: Column) -> Column:
    """Canonical decomposition with every combining mark removed ('ñ' -> 'n')."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(c, src, dst), "\\p{Mn}+", "")


def fold_full(c: Column) -> Column:
    """Trimmed, lower-cased, accent-free name: the form names are matched on across stores."""
    return drop_accents(F.lower(strip_ws(c)))


def fold_padded(c: Column) -> Column:
    """' ' + lower(name) with only á é í ó ú ü ñ folded + ' ': what keyword rules match."""
    return F.concat(
        F.lit(" "), F.translate(F.lower(c), PADDED_FOLD_FROM, PADDED_FOLD_TO), F.lit(" ")
    )


def name_key(c: Column) -> Column:
    """Grouping key of a product name: full fold with white-space runs made one space."""
    return squash_ws(fold_full(c))
