"""Tests for parsing, money, calendar and pseudonymisation expressions. All malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_as_dict, get_physical_plan, collect_sorted_rows
from tests.made_up import make_df
from tillhouse.errors import ConfigurationError
from tillhouse.functions.dates import calendar_attributes, to_utc_date
from tillhouse.functions.money import (
    round_to_cents,
    exact_sum,
    mean_eur,
    rounded_ratio,
    sum_eur,
)
from tillhouse.functions.parsing import (
    NA_TOKENS,
    na_to_null_sql,
    number,
    parse_boolean,
    parse_date,
    parse_integer,
)
from tillhouse.functions.pseudonyms import pseudonymise
from tillhouse.settings import PSEUDONYM_SECRET, PSEUDONYM_SECRET_ENV_VAR


def evaluate_expression(spark, expression, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return collect_as_dict(df.withColumn("result", expression), "text", "result")


def test_na_tokens_match_exactly_without_trimming(spark):
    expected = dict.fromkeys(NA_TOKENS) | {
        text: text for text in (" N/A", " ", "none", "Na", "0")
    }
    assert (
        evaluate_expression(spark, F.expr(na_to_null_sql("text")), expected) == expected
    )


def test_number_parses_only_plain_decimals_below_one_billion(spark):
    valid = {
        " 7 ": 7,
        "+3": 3,
        ".5": 0.5,
        "5.": 5,
        "-1E-2": -0.01,
        "1e1": 10,
        "999999999.5": 999999999.5,
    }
    invalid = [
        "1,5",
        "2d",
        "2f",
        "9.99 €",
        "inf",
        "Infinity",
        "0x10",
        "1e9",
        "1e400",
        ".",
        "1e",
        "7\n",
        "\t7",
        "٣",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, number("text"), expected) == expected


def test_parse_integer_truncates_towards_zero(spark):
    expected = {"1.9": 1, "-1.9": -1, "1067.0": 1067, "one": None}
    assert evaluate_expression(spark, parse_integer("text"), expected) == expected


def test_parse_date_accepts_only_valid_in_range_dates_without_extra_text(spark):
    valid = {
        "2024-1-2": date(2024, 1, 2),
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
    }
    invalid = [
        "2024/01/02",
        "2025-02-29",
        "1677-09-21",
        "2262-04-12",
        "2024-01-02 ",
        "2024-01-02T10:00",
        "2024",
        "24-1-2",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, parse_date("text"), expected) == expected


def test_parse_boolean_returns_true_only_for_true_literal(spark):
    expected = {
        "True": True,
        "\t TRUE\r\n": True,
        "yes": False,
        "1": False,
        "true.": False,
        None: False,
    }
    assert evaluate_expression(spark, parse_boolean("text"), expected) == expected


def test_round_to_cents_matches_numpy(spark):
    rng = random.Random(0)
    amounts = {
        28231.065000000002,
        8395.245,
        *(rng.randrange(10**6) / 100 * 0.95 * 3 for _ in range(2000)),
    }
    df = make_df(spark, "amount double", [(amount,) for amount in amounts])
    rounded = collect_as_dict(
        df.withColumn("rounded", round_to_cents(F.col("amount"))), "amount", "rounded"
    )
    assert rounded == {amount: np.round(amount, 2) for amount in amounts}


def test_exact_sum_avoids_floating_point_error_and_integer_overflow(spark):
    rng = random.Random(0)
    amounts = [Decimal(rng.randrange(-(10**13), 10**13)) / 100 for _ in range(1000)]
    amounts += [Decimal("0.10")] * 1000 + [Decimal(10**18)] * 20
    df = make_df(
        spark, "amount double", [(float(amount),) for amount in amounts]
    ).repartition(5)
    assert collect_sorted_rows(df.agg(exact_sum("amount"))) == [(sum(amounts),)]


def test_sums_and_means_handle_all_null_input(spark):
    df = make_df(spark, "amount double", [(None,)])
    assert collect_sorted_rows(
        df.agg(exact_sum("amount"), sum_eur("amount"), mean_eur("amount"))
    ) == [(None, 0.0, None)]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = [
        (-1, 8, -0.13),
        (1, 0, None),
        (1, 8, 0.13),
        (2, 3, 0.67),
        (10**12 - 1, 8 * 10**12, 0.12),
    ]
    df = make_df(spark, "top bigint, bottom bigint", [case[:2] for case in cases])
    assert (
        collect_sorted_rows(
            df.withColumn("quotient", rounded_ratio(F.col("top"), F.col("bottom")))
        )
        == cases
    )


def test_to_utc_date_ignores_session_time_zone(shuffling_spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),),
        (datetime(2025, 6, 30, 23, 30, tzinfo=UTC),),
    ]
    dates_df = make_df(shuffling_spark, "instant timestamp", timestamps).select(
        to_utc_date("instant")
    )
    assert collect_sorted_rows(dates_df) == [
        (date(1969, 12, 31),),
        (date(2025, 6, 30),),
    ]


def test_calendar_has_iso_weeks_and_english_names(spark):
    dates_df = make_df(
        spark, "day date", [(date(2024, 12, 29),), (date(2024, 12, 30),)]
    )
    assert collect_sorted_rows(dates_df.withColumns(calendar_attributes("day"))) == [
        (date(2024, 12, 29), 2024, 4, 12, "December", 52, "Sunday", True),
        (date(2024, 12, 30), 2024, 4, 12, "December", 1, "Monday", False),
    ]


def test_pseudonyms_are_unique_deterministic_and_do_not_contain_the_input(spark):
    values = [None, "nan", "DE-CUST-1", "de-cust-1", "DE-CUST-1 ", *"0123456789abcdefg"]
    pseudonyms = evaluate_expression(spark, pseudonymise(spark, "text"), values)
    assert len(set(pseudonyms.values()) - {None}) == len(values)
    assert not any(value in pseudonyms[value] for value in values[1:])
    assert evaluate_expression(spark, pseudonymise(spark, "text"), values) == pseudonyms


def test_pseudonyms_depend_on_secret_without_exposing_it_in_query_plan(spark):
    other_session = spark.newSession()
    other_session.conf.set(PSEUDONYM_SECRET, "another made-up secret")
    assert evaluate_expression(
        other_session, pseudonymise(other_session, "text"), ["x"]
    ) != evaluate_expression(spark, pseudonymise(spark, "text"), ["x"])
    assert "made-up" not in get_physical_plan(
        other_session.range(1)
        .selectExpr("string(id) AS text")
        .select(pseudonymise(other_session, "text"))
    )


def test_pseudonymise_raises_when_secret_is_missing(spark, monkeypatch):
    monkeypatch.delenv(PSEUDONYM_SECRET_ENV_VAR, raising=False)
    session = spark.newSession()
    session.conf.unset(PSEUDONYM_SECRET)
    with pytest.raises(ConfigurationError, match=PSEUDONYM_SECRET_ENV_VAR):
        pseudonymise(session, "text")
