"""Unicode-aware cleaning of labels and headers."""

import sys
import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's `trim` and `\s` miss tabs or no-break spaces. U+3000 is the highest whitespace code point.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"

# Matches any character other than visible ASCII.
NON_GRAPHIC_ASCII_PATTERN = "[^!-~]"

# Spark has no Unicode normalization function, but it bundles ICU for its collations.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


@cache
def _build_combining_marks_pattern() -> str:
    """Build a regex that matches combining marks (characters with a nonzero combining class)."""
    code_points = map(
        ord, filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1)))
    )
    ranges = []
    for _, group in groupby(enumerate(code_points), key=lambda pair: pair[1] - pair[0]):
        consecutive = [code_point for _, code_point in group]
        ranges.append(rf"\x{{{consecutive[0]:x}}}-\x{{{consecutive[-1]:x}}}")
    # The leading character class short-circuits the long list of ranges for Latin letters.
    return rf"[[^\x00-\u02ff]&&[{''.join(ranges)}]]"


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def clean_label(text: Column) -> Column:
    """Trim and uppercase a label, preserving accents and internal whitespace."""
    return F.upper(trim_whitespace(text))


def fold(text: Column) -> Column:
    """Lowercase, apply NFKD and strip combining marks, folding accented and full-width letters."""
    decomposed = F.reflect(
        F.lit(ICU_NORMALIZER), F.lit("decompose"), F.lower(text), F.lit(True)
    )
    return F.when(
        F.isnotnull(text),
        F.regexp_replace(decomposed, _build_combining_marks_pattern(), ""),
    )


def normalize_text(text: Column) -> Column:
    """Trim, fold and collapse whitespace so that spelling variants of a name compare equal."""
    normalized = F.regexp_replace(fold(trim_whitespace(text)), WHITESPACE_PATTERN, " ")
    # Fast path: most cells are numbers, dates or ASCII words, which only need lowercasing.
    return F.when(
        F.regexp_like(text, F.lit(NON_GRAPHIC_ASCII_PATTERN)), normalized
    ).otherwise(F.lower(text))


def row_text(cells: Column) -> Column:
    """Normalize a sheet row's non-null cells and join them with ` | `."""
    return F.array_join(F.transform(cells, normalize_text), " | ")
