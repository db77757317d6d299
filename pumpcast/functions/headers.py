"""Detect the header row of a price table and locate its columns."""

import unicodedata
from collections.abc import Callable, Iterable, Sequence
from itertools import filterfalse

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpcast.functions.conditions import all_of, any_of
from pumpcast.functions.text import fold

# A header row must contain a keyword from each group: state, product and municipality.
HEADER_KEYWORDS = [("estado", "uf"), ("produto",), ("municip",)]

# Text that folds to `produto` has seven consecutive characters that are its letters or non-ASCII.
# This prefilter is far cheaper than folding and excludes nearly every data row.
PRODUCT_PREFILTER_PATTERN = r"[produtPRODUT\P{ASCII}]{7}"

# Keyword sets that identify each field's header cell, in priority order.
COLUMN_RULES = {
    "state_pos": [("estado",), ("uf",)],
    "municipality_pos": [("municip",)],
    "product_pos": [("produto",)],
    "price_pos": [
        ("preco", "medio", "revenda"),
        ("preco", "medio", "venda"),
        ("preco", "revenda"),
    ],
    "end_pos": [("data", "final")],
    "start_pos": [("data", "inicial")],
}
REQUIRED_COLUMNS = ("state_pos", "municipality_pos", "product_pos", "price_pos")


def has_header_words(folded_text: Column) -> Column:
    """Check whether folded text contains the header keywords, including as substrings."""
    return all_of(
        any_of(map(folded_text.contains, synonyms)) for synonyms in HEADER_KEYWORDS
    )


def is_header_candidate(cells: Column) -> Column:
    """Apply a cheap prefilter that passes every header-like row and rejects nearly all others."""
    return F.concat_ws("|", cells).rlike(PRODUCT_PREFILTER_PATTERN)


def is_header_like(cells: Column) -> Column:
    """Check whether a row's combined cells contain the header keywords. Title rows can match."""
    # Wrapping the text in a one-element array folds it once instead of once per keyword.
    return is_header_candidate(cells) & F.exists(
        F.array(fold(F.concat_ws("|", cells))), has_header_words
    )


def make_header_predicate() -> Callable[[Iterable[str]], bool]:
    """Build a Python equivalent of `is_header_like` for the decoder to apply to streamed rows."""

    def is_header(values: Iterable[str]) -> bool:
        text = unicodedata.normalize("NFKD", "|".join(values).lower())
        text = "".join(filterfalse(unicodedata.combining, text))
        return all(
            any(keyword in text for keyword in synonyms) for synonyms in HEADER_KEYWORDS
        )

    return is_header


def find_column_position(
    folded_cells: Column, rules: Sequence[Sequence[str]]
) -> Column:
    """Return the zero-based index of the leftmost matching cell, trying the rules in order."""

    def find_first_match(keywords: Sequence[str]) -> Column:
        matches = F.transform(
            folded_cells, lambda cell: all_of(map(cell.contains, keywords))
        )
        return F.nullifzero(F.array_position(matches, True))

    return (F.coalesce(*map(find_first_match, rules)) - 1).cast("int")
