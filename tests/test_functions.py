"""Test scalar functions against explicit examples and their Python reference implementations."""

import random
from datetime import datetime
from itertools import permutations
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from deedflow.functions.conversion import as_number, as_text, as_timestamp
from deedflow.functions.dates import (
    index_to_key,
    iso_seconds,
    key_to_index,
    month_key,
    month_start,
    tenure_months,
)
from deedflow.functions.money import format_euros, money_sum
from deedflow.functions.parsing import parse_number, parse_timestamp
from deedflow.functions.sql import literal, quoted
from deedflow.functions.text import pad_department, strip, table_name
from deedflow.operators.dashboard import compute_kpis
from deedflow.session import create_local_dataframe
from deedflow.sources.headers import clean_headers
from tests import plain_rules


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a SQL expression on column ``v`` and maps each input value to its result."""

    def evaluate_sql(sql: str, values, sql_type: str = "STRING") -> dict:
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"v {sql_type}"
        ).repartition(2)
        return dict(map(tuple, df.selectExpr("v", sql).collect()))

    return evaluate_sql


def _generate_random_strings(*parts: list[str]) -> list[str]:
    rng = random.Random(1)
    return ["".join(map(rng.choice, parts)) for _ in range(6000)]


@pytest.mark.parametrize("dayfirst", [False, True])
def test_parse_timestamp_matches_reference(evaluate, dayfirst):
    date_parts = [
        "0",
        "1",
        "2",
        "02",
        "03",
        "9",
        "12",
        "13",
        "29",
        "30",
        "31",
        "32",
        "001",
    ]
    years = [
        "2024",
        "2024",
        "2023",
        "1677",
        "1678",
        "2261",
        "2262",
        "9999",
        "24",
        "２０２４",
    ]
    times = [
        "",
        "",
        "",
        " 02:30",
        "T23:59:59",
        " 24:00",
        " 1:00",
        "T10:00:60",
        " 10:00:00.1234567",
        " 10:00:00.",
        "T",
    ]
    zones = ["", "", "", "Z", "+01:00", "-25:00", " UTC"]
    padding = ["", "", "\xa0", "\n", " \t", "x"]
    values = _generate_random_strings(
        padding, years, ["-"], date_parts, ["-"], date_parts, times, zones, padding
    )
    values += _generate_random_strings(
        padding, date_parts, ["/"], date_parts, ["/"], years, times, zones, padding
    ) + [None, "", "45123", "2024"]
    actual = evaluate(parse_timestamp("v", dayfirst), values)
    assert actual == {value: plain_rules.timestamp(value, dayfirst) for value in values}
    assert len(set(actual.values())) > 100


def test_ambiguous_slash_dates_respect_dayfirst(evaluate):
    values = ["09/03/2024", "28/5/2024", "5/28/2024"]
    assert [
        parsed.month
        for _, parsed in sorted(evaluate(parse_timestamp("v"), values).items())
    ] == [9, 5, 5]
    assert [
        parsed.month
        for _, parsed in sorted(evaluate(parse_timestamp("v", True), values).items())
    ] == [3, 5, 5]


def test_parse_number_matches_reference(evaluate):
    padding = ["", "", "\xa0", "\n"]
    values = _generate_random_strings(
        padding,
        ["", "+", "-"],
        ["", "0", "75", "7 5"],
        ["", ".", ".50", ",5"],
        ["", "E+03", "e999", "d"],
        padding,
    )
    values += [None, "nan", "Infinity", "0x10", "٣"]
    assert evaluate(parse_number("v"), values) == {
        value: plain_rules.number(value) for value in values
    }


def test_strip_removes_only_unicode_whitespace(evaluate):
    values = [
        text for c in map(chr, range(0x3100)) for text in (c, f"{c}a b", f"a b{c}")
    ]
    assert evaluate(strip("v"), values) == {
        value: plain_rules.strip(value) for value in values
    }


@pytest.mark.parametrize(
    "sql, sql_type, expected",
    [
        (
            pad_department("v"),
            "STRING",
            {"1": "01", "": "00", "2a": "2a", "971": "971", None: None},
        ),
        (
            as_text("v", "double"),
            "DOUBLE",
            {7.0: "7", -0.0: "0", 12345678.5: "12345678.5", 1e-5: "0.00001"},
        ),
        (as_text("v", "double"), "DOUBLE", {1e20: "1" + "0" * 20, float("inf"): None}),
        (
            as_text("v", "decimal"),
            "DECIMAL(12, 2)",
            {Decimal("70.00"): "70", Decimal("7.50"): "7.5"},
        ),
        (as_text("v", "boolean"), "BOOLEAN", {True: None}),
        (as_timestamp("v", "long"), "BIGINT", {45123: None}),
        (as_number("v", "double"), "DOUBLE", {2.5: 2.5, float("-inf"): None}),
        (
            format_euros("v"),
            "DOUBLE",
            {
                6650.5: "6 650 €",
                1234567.5: "1 234 568 €",
                -0.3: "0 €",
                -1200.0: "-1 200 €",
            },
        ),
        (
            month_key("v"),
            "TIMESTAMP_NTZ",
            {datetime(2024, 1, 31, 23, 59): "2024-01", None: None},
        ),
        (
            iso_seconds("v"),
            "TIMESTAMP_NTZ",
            {datetime(2024, 3, 31, 2, 30, 0, 999999): "2024-03-31T02:30:00"},
        ),
        (month_start("v"), "STRING", {"2024-02": datetime(2024, 2, 1), None: None}),
        (
            index_to_key(key_to_index("v") + " + 1"),
            "STRING",
            {"2023-12": "2024-01", "2024-09": "2024-10"},
        ),
        (
            table_name("'Book'", "v"),
            "STRING",
            {None: "Book", "Q1 2024": "book__q1_2024", "(Été)": "book__été"},
        ),
        (
            tenure_months("TIMESTAMP_NTZ '2024-01-01'", "v"),
            "TIMESTAMP_NTZ",
            # The third timestamp is exactly half an average month after January 1.
            {
                datetime(2024, 1, 16): 0,
                datetime(2024, 1, 17): -1,
                datetime(2024, 1, 16, 5, 14, 33): 0,
                None: None,
            },
        ),
    ],
)
def test_scalar_expression_returns_expected_values(evaluate, sql, sql_type, expected):
    assert evaluate(sql, expected, sql_type) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_matches_decimal_arithmetic(spark, partitions):
    rng = random.Random(3)
    cents = [rng.randrange(-(10**5), 10**7) for _ in range(5000)]
    amounts_df = create_local_dataframe(
        spark, [(value / 100,) for value in cents] + [(None,)], "v DOUBLE"
    ).repartition(partitions)
    assert amounts_df.selectExpr(money_sum("v")).first()[0] == sum(cents) / 100
    assert amounts_df.filter("v IS NULL").selectExpr(money_sum("v")).first()[0] == 0


@pytest.mark.parametrize(
    "amounts, total", [([4e15, 0.3, 0.2], 4e15 + 0.5), ([1e308, 1.0], 1e308)]
)
def test_money_sum_avoids_rounding_drift_and_overflow(spark, amounts, total):
    assert (
        create_local_dataframe(spark, [(v,) for v in amounts], "v DOUBLE")
        .selectExpr(money_sum("v"))
        .first()[0]
        == total
    )


@pytest.mark.parametrize("amounts", list(permutations([1e17, 7.0, -1e17])))
def test_money_sum_avoids_catastrophic_cancellation_in_any_order(spark, amounts):
    ordered_df = create_local_dataframe(
        spark, [(v,) for v in amounts], "v DOUBLE"
    ).coalesce(1)
    assert ordered_df.selectExpr(money_sum("v")).first()[0] == 7


@pytest.mark.parametrize(
    "fees, text",
    [
        ([1e17, 7.5], "100 000 000 000 000 008 €"),
        ([-0.25], "0 €"),
        ([], "0 €"),
        ([1e24], f"1{' 000' * 8} €"),
    ],
)
def test_formatted_kpi_total_uses_exact_sum(spark, fees, text):
    schema = "compromise_signed_at DATE, deed_at DATE, fees_ht DOUBLE"
    fact_df = create_local_dataframe(spark, [(None, None, fee) for fee in fees], schema)
    assert compute_kpis(fact_df).first().ca_ht_text == text


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's \\n ${spark.master} `a.b` \"%_\n"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
    assert spark.range(1).toDF("a.`b` c").selectExpr(quoted("a.`b` c")).first()[0] == 0


def test_clean_headers_normalizes_and_deduplicates_names():
    headers = [
        "Date Entrée",
        "E-mail",
        " Honoraires (HT)\n",
        "a b",
        "a-b",
        "a_b_3",
        "A / B",
        "€",
        "col_8",
        "N° ﬁche",
    ]
    assert (
        clean_headers(headers)
        == "date_entree e_mail honoraires_ht a_b a_b_2 a_b_3 a_b_4 col_8 col_8_2 n_fiche".split()
    )


@given(st.lists(st.text() | st.sampled_from(["a", "a_2", "", "col_1"])))
def test_clean_headers_returns_unique_names_and_is_idempotent(headers):
    names = clean_headers(headers)
    assert len(set(names)) == len(headers)
    assert clean_headers(names) == names
