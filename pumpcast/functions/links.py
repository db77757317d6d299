"""Extract weekly workbook links from a listing page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpcast.functions.parsing import parse_iso_date

# The publisher's formats for weekly summary links and for the date range in their filenames.
WORKBOOK_LINK_PATTERN = r'(?iu)href="([^"]*resumo_semanal_lpc_[^"]*\.xlsx)"'
DATED_FILENAME_PATTERN = (
    r"resumo_semanal_lpc_\d{4}-\d{2}-\d{2}_(\d{4}-\d{2}-\d{2})\.xlsx"
)


def extract_links(html: Column) -> Column:
    """Extract all double-quoted workbook links verbatim, matching case-insensitively."""
    return F.regexp_extract_all(html, F.lit(WORKBOOK_LINK_PATTERN), 1)


def to_absolute_url(link: Column, origin: str) -> Column:
    """Prepend the site origin to a link that does not start with `http`."""
    return F.when(link.startswith("http"), link).otherwise(
        F.concat(F.lit(origin), link)
    )


def parse_filename_week_end(url: Column) -> Column:
    """Parse the week end date from a URL's filename. Return null if it is missing or invalid."""
    return parse_iso_date(F.regexp_extract(url, DATED_FILENAME_PATTERN, 1))


def workbook_links(html: Column, origin: str) -> Column:
    """Return distinct absolute links as `(link_pos, url, week_end)`, in first-seen order."""

    def to_link_struct(url: Column, position: Column) -> Column:
        week_end = parse_filename_week_end(url)
        return F.struct(
            position.alias("link_pos"), url.alias("url"), week_end.alias("week_end")
        )

    urls = F.transform(extract_links(html), lambda link: to_absolute_url(link, origin))
    return F.transform(F.array_distinct(urls), to_link_struct)
