"""Parse price tables from sheets with varying layouts.

Each sheet's layout is stored as data: a header row and a column position for each field. This lets
a single query plan read any number of sheets with different layouts.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from pumpcast.functions.conditions import first_matching_label, all_not_null
from pumpcast.functions.headers import (
    COLUMN_RULES,
    REQUIRED_COLUMNS,
    find_column_position,
)
from pumpcast.functions.parsing import parse_decimal, parse_sheet_date
from pumpcast.functions.products import classify_product
from pumpcast.functions.statuses import OK
from pumpcast.functions.text import clean_label, fold, trim_whitespace
from pumpcast.operators.projection import with_columns_no_pushdown

# Constant columns added to every loaded price.
PRICE_LABELS = {
    "currency": "BRL",
    "unit": "R$/litro",
    "source": "anp_resumo_semanal_lpc",
}

TOWN_KEY = ("state", "municipality")


@dataclass(frozen=True)
class Town:
    """A town's uppercase labels as they appear in the sheets, and the location key for its prices."""

    state: str
    municipality: str
    location_key: str

    def matches(self) -> Column:
        """Check whether a record belongs to this town. Sensitive to accents and inner whitespace."""
        return (F.col("state") == self.state) & (
            F.col("municipality") == self.municipality
        )


RIO_DE_JANEIRO = Town("RJ", "RIO DE JANEIRO", "rio_de_janeiro_rj_sudeste")


def with_layout(sheets: DataFrame) -> DataFrame:
    """Add `header_row`, column positions and a `verdict` from a `header` of `(row_idx, cells)`."""
    normalized = sheets.withColumns(
        {
            "header_row": F.col("header.row_idx"),
            "names": F.transform("header.cells", fold),
        }
    )
    header_names = F.col("names")
    positions = {
        field: find_column_position(header_names, rules)
        for field, rules in COLUMN_RULES.items()
    }
    failure_conditions = {
        "no_header": F.isnull("header_row"),
        "missing_column": ~all_not_null(*REQUIRED_COLUMNS),
    }
    with_positions = with_columns_no_pushdown(normalized, positions).drop("names")
    return with_positions.withColumn(
        "verdict", first_matching_label(failure_conditions, OK)
    )


def with_parsed_fields(
    rows: DataFrame, run_day: date | None, day_first: bool = False
) -> DataFrame:
    """Parse `cells` into cleaned labels, `product`, `date` and `price` using the layout positions.

    The date column is chosen per sheet: week end, then week start. If neither exists, the date
    falls back to `run_day`, if given. A blank or invalid date cell yields a null date.
    `cells` is either an array or a map keyed by column index.
    """
    is_sparse = isinstance(rows.schema["cells"].dataType, MapType)

    def get_cell(position: Column | str) -> Column:
        return (
            F.try_element_at("cells", position)
            if is_sparse
            else F.get("cells", position)
        )

    date_position = F.coalesce("end_pos", "start_pos")
    text_columns = {
        "state": clean_label(get_cell("state_pos")),
        "municipality": clean_label(get_cell("municipality_pos")),
        "product_label": clean_label(get_cell("product_pos")),
        "date_text": trim_whitespace(get_cell(date_position)),
        "price_text": trim_whitespace(get_cell("price_pos")),
    }
    parsed_date = parse_sheet_date(F.col("date_text"), day_first)
    parsed_columns = {
        "product": classify_product(F.col("product_label")),
        "date": F.when(F.isnull(date_position), run_day).otherwise(parsed_date),
        "price": parse_decimal(F.col("price_text")),
    }
    return with_columns_no_pushdown(
        with_columns_no_pushdown(rows, text_columns), parsed_columns
    )


def has_valid_price() -> Column:
    """Check whether a record has a town, a supported fuel product, a date and a price."""
    return all_not_null(*TOWN_KEY, "product", "date", "price")


def with_price_labels(prices: DataFrame) -> DataFrame:
    """Add the constant `currency`, `unit` and `source` columns for bronze prices."""
    return prices.withColumns(
        {name: F.lit(label) for name, label in PRICE_LABELS.items()}
    )
