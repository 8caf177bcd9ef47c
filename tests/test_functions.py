"""Check that column expressions return the same lenient results with ANSI mode on and off."""

import re
from datetime import date
from decimal import Decimal
from hashlib import md5
from itertools import product

import pytest
from pyspark.sql import functions as F

from jobtide.functions import arrays, dates, numbers, text
from jobtide.operators.columns import ColumnMapping, apply_mapping, cast_columns


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, setting):
    setting("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            numbers.whole_number,
            {
                "007": 7,
                " -3 ": -3,
                "+4": 4,
                "4.0": None,
                "4\t": None,
                str(2**63): None,
                None: None,
            },
        ),
        (
            numbers.comma_number,
            {
                "1500,50": 1500.5,
                ",5": 0.5,
                "1.234,56": None,
                "1e3": None,
                "9" * 309: None,
                "": None,
            },
        ),
        (numbers.comma_number, {"0" * 400 + "1,5": 1.5, "1" + "0" * 308: 1e308}),
        (
            numbers.truncated_comma_number,
            {
                "44,00": 44,
                "37," + "9" * 40: 37,
                "-0,9": 0,
                "3000000000": None,
                "x": None,
            },
        ),
        (
            dates.month_from_text,
            {
                "202001": date(2020, 1, 1),
                "100001": date(1000, 1, 1),
                "202013": None,
                "202001 ": None,
            },
        ),
        (
            dates.parse_date,
            {
                "2019-12-01 00:00:00": date(2019, 12, 1),
                "2019-02-30": None,
                "2019": None,
                "2019-12-01x": None,
            },
        ),
        (
            text.ascii_fold,
            {
                "São Ação": "Sao Acao",
                "ÆØœß ǽ": "AEOoess ae",
                "1ª – “x’s”": '1a - "x\'s"',
                '\\ "a"': '\\ "a"',
            },
        ),
        (
            text.ascii_fold,
            {
                "a\N{COMBINING TILDE}\N{NO-BREAK SPACE}": "a ",
                "東京": "東京",
                None: None,
            },
        ),
        (
            text.folder_name,
            {
                "a/b: 100%": "a/b: 100%",
                "São": f"Sao~{md5('São'.encode()).hexdigest()}",
                None: None,
            },
        ),
    ],
)
def test_string_inputs_are_converted_as_documented(evaluate, expression, cases):
    assert evaluate(expression, cases) == list(cases.values())


def test_headers_are_normalized_to_column_names():
    expected = {
        "CNAE 2.0 Classe": "cnae_2_0_classe",
        "ADMITIDOS/DESLIGADOS": "admitidos_desligados",
        "RAÇA": "raca",
    }
    assert {
        header: text.header_to_column_name(header) for header in expected
    } == expected


def test_number_parsing_matches_python_on_short_strings(evaluate):
    inputs = [
        "".join(characters)
        for length in range(6)
        for characters in product("07 -,.e", repeat=length)
    ]

    def parse_with_python(value):
        stripped = value.strip(" ")
        if not (
            re.fullmatch(r"-?\d*[.,]?\d*", stripped) and re.search(r"\d", stripped)
        ):
            return None, None, None
        number = Decimal(stripped.replace(",", "."))
        return (
            int(number) if re.fullmatch(r"-?\d+", stripped) else None,
            float(number),
            int(number),
        )

    def parse_with_spark(column):
        return F.struct(
            numbers.whole_number(column),
            numbers.comma_number(column),
            numbers.truncated_comma_number(column),
        )

    assert list(map(tuple, evaluate(parse_with_spark, inputs))) == list(
        map(parse_with_python, inputs)
    )


def test_month_from_number(evaluate):
    actual = evaluate(
        dates.month_from_number, [201512, 201513, 0, -201501, 2**40 + 1, None], "bigint"
    )
    assert actual == [date(2015, 12, 1), *[None] * 5]


def test_difference_returns_empty_array_for_short_series(evaluate):
    series = [[1, 4, 9, 16, 25], [1, 2], [], None]
    assert evaluate(
        lambda values: arrays.difference(values, 1, 2), series, "array<bigint>"
    ) == [[4, 4], [], [], None]


def test_mapping_supports_special_characters_in_column_names(spark):
    df = spark.createDataFrame(
        [("01", "2,5", "2020-01-31")], ["cnae 2.0 classe", "a/`b`", "mês"]
    )
    mappings = [
        ColumnMapping("a/`b`", "pay", "double"),
        ColumnMapping("cnae 2.0 classe", "cnae", "bigint"),
    ]
    assert apply_mapping(df, mappings).first().asDict() == {"pay": 2.5, "cnae": 1}
    assert tuple(
        cast_columns(df, {"cnae 2.0 classe": "int", "mês": "date"}).first()
    ) == (1, "2,5", date(2020, 1, 31))
