"""Edge-case tests for the column expressions."""

import re
import sys
import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F

from pumpcast.functions import dates, headers, links, parsing, text
from pumpcast.functions.products import classify_product
from tests.support import utc_timestamp, day, collect_dicts

CELLS_TYPE = pa.list_(pa.string())


def apply_column_function(spark, function, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [
        row["result"]
        for row in collect_dicts(df.select(function(F.col("value")).alias("result")))
    ]


def assert_function_outputs(spark, function, cases: dict, data_type=pa.string()):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


def test_normalize_text(spark):
    cases = {
        "\tPREÇO  MÉDIO\n": "preco medio",
        "Município": "municipio",
        "Data ﬁnal": "data final",
        "Ｐroduto": "produto",
        "Nº m³": "no m3",
        "Łódź": "łodz",
        "´a": " a",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, text.normalize_text, cases)


def test_normalize_text_matches_unicodedata_for_every_character(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned_chars = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    chunks = [
        ".".join(assigned_chars[start : start + 200])
        for start in range(0, len(assigned_chars), 200)
    ]
    combining_marks = {
        ord(char): None for char in assigned_chars if unicodedata.combining(char)
    }
    expected = [
        re.sub(
            r"\s+",
            " ",
            unicodedata.normalize("NFKD", chunk.strip().lower()).translate(
                combining_marks
            ),
        )
        for chunk in chunks
    ]
    assert apply_column_function(spark, text.normalize_text, chunks) == expected


def test_clean_label_keeps_accents_and_inner_spacing(spark):
    assert_function_outputs(
        spark, text.clean_label, {" niterói\t": "NITERÓI", "a  b": "A  B", None: None}
    )


def test_row_text_keeps_empty_cells_and_skips_nulls(spark):
    rows = [["UF", None, " ", "Preço"], [None], []]
    assert apply_column_function(spark, text.row_text, rows, CELLS_TYPE) == [
        "uf |  | preco",
        "",
        "",
    ]


def test_parse_decimal(spark):
    valid = {"5.49": 5.49, ".5": 0.5, "-47.": -47.0, "+1E-2": 0.01}
    invalid = [
        "5,49",
        "5f",
        "1d",
        "",
        "-",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "5\n",
        "５",
    ]
    assert_function_outputs(
        spark, parsing.parse_decimal, valid | dict.fromkeys([*invalid, None])
    )


def test_parse_iso_date(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "45297",
        "0000-01-01",
        "2024-02-29 10:00:00",
    ]
    valid = {"2024-02-29": day("2024-02-29")}
    assert_function_outputs(
        spark, parsing.parse_iso_date, valid | dict.fromkeys(invalid)
    )


def test_parse_sheet_date_prefers_month_first_format(spark):
    cases = {
        "2024-01-13": day("2024-01-13"),
        "2024-01-13T23:59:59": day("2024-01-13"),
        "06/01/2024": day("2024-06-01"),
        "13/1/2024": day("2024-01-13"),
        **dict.fromkeys(["2024-01-13 24:00:00", "31/02/2024", "1/1/24", "45297", ""]),
    }
    assert_function_outputs(spark, parsing.parse_sheet_date, cases)


def test_parse_instant_assumes_utc(spark):
    cases = {
        "2024-03-01 10:00:00": utc_timestamp("2024-03-01 10:00"),
        "2024-03-01T10:00:00.25Z": utc_timestamp("2024-03-01 10:00:00.250"),
        "2024-03-01T22:00:00-03:00": utc_timestamp("2024-03-02 01:00"),
        **dict.fromkeys(["2024-03-01", "2024-03-01 10:00", "2024-02-30 10:00:00"]),
        **dict.fromkeys(["2024-03-01 10:00:00.1234567", "2024-03-01 10:00:00 UTC"]),
    }
    assert_function_outputs(spark, parsing.parse_instant, cases)


def test_day_and_hour_truncation_use_utc(spark):
    end_of_day = utc_timestamp("2024-03-04 23:59:59.999999")
    data_type = pa.timestamp("us", "UTC")
    assert apply_column_function(spark, dates.utc_day, [end_of_day], data_type) == [
        day("2024-03-04")
    ]
    assert apply_column_function(spark, dates.utc_hour, [end_of_day], data_type) == [
        utc_timestamp("2024-03-04 23:00")
    ]


def test_week_runs_from_sunday_to_saturday(spark):
    cases = {day("2024-03-02"): day("2024-03-02"), day("2024-03-03"): day("2024-03-09")}
    assert_function_outputs(spark, dates.week_end, cases, pa.date32())


def test_extract_workbook_links(spark):
    name = "resumo_semanal_lpc_2024-01-14_2024-01-20"
    page = f"""
        <a href="/{name}.xlsx"> <a href="https://site/{name}.xlsx"> <a href='/x/{name}.xlsx'>
        <a href="/{name}.pdf"> <!-- <a data-HREF="{name}.XLSX"> -->
        <a href="HTTP://a/resumo_semanal_lpc_2024-02-24_2024-02-30.xlsx">"""
    (extracted_links,) = apply_column_function(
        spark, lambda html: links.workbook_links(html, "https://site"), [page]
    )
    assert [tuple(link.values()) for link in extracted_links] == [
        (0, f"https://site/{name}.xlsx", day("2024-01-20")),
        (1, f"https://site{name}.XLSX", None),
        (2, "https://siteHTTP://a/resumo_semanal_lpc_2024-02-24_2024-02-30.xlsx", None),
    ]


def test_header_keywords_match_substrings_but_not_across_cells(spark):
    rows = [
        ["Produtos manufaturados por município"],
        ["U", "F", "produto", "municipio"],
        [],
    ]
    assert apply_column_function(spark, headers.is_header_like, rows, CELLS_TYPE) == [
        True,
        False,
        False,
    ]


def test_header_prefilter_has_no_false_negatives(spark):
    bigram_pattern = re.compile("pr|ro|od|du|ut|to")
    characters = map(chr, range(sys.maxunicode + 1))
    assert not any(
        bigram_pattern.search(unicodedata.normalize("NFKD", char.lower()))
        for char in characters
    )
    spellings = ["pRoDuTo", "ＰＲＯＤＵＴＯ", "pro\u0301dutº", "𝐩roduto"]
    rows = [["UF", "Município", spelling] for spelling in spellings]
    assert all(apply_column_function(spark, headers.is_header_like, rows, CELLS_TYPE))


def test_column_rule_order_takes_precedence_over_cell_order(spark):
    def find_price_position(cells):
        return headers.find_column_position(cells, headers.COLUMN_RULES["price_pos"])

    rows = [
        ["preco minimo revenda", None, "preco medio venda", "revenda: preco medio"],
        ["preco minimo revenda", "preco maximo revenda"],
        ["preco"],
    ]
    assert apply_column_function(spark, find_price_position, rows, CELLS_TYPE) == [
        3,
        0,
        None,
    ]


def test_classify_product(spark):
    cases = {"ETANOL COM GASOLINA": "gasolina", "ETANOL HIDRATADO": "etanol"}
    assert_function_outputs(spark, classify_product, cases | {"GLP": None, None: None})
