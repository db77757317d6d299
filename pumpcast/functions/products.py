"""Classify product labels into the fuel types whose prices are tracked."""

from pyspark.sql import Column

from pumpcast.functions.conditions import first_matching_label

GASOLINE = "gasolina"
ETHANOL = "etanol"

# The keyword that identifies each fuel in a sheet's product label. Gasoline takes precedence.
PRODUCT_KEYWORDS = {GASOLINE: "GASOLINA", ETHANOL: "ETANOL"}


def classify_product(label: Column) -> Column:
    """Map an uppercase label to its fuel type, ignoring grade. Return null for other products."""
    return first_matching_label(
        {
            product: label.contains(keyword)
            for product, keyword in PRODUCT_KEYWORDS.items()
        }
    )
