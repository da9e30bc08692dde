"""Tests that incremental loads match a full load, including after retries and crashes."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import collect_as_dict, collect_sorted_rows
from tests.made_up import make_raw_sales_df, make_sale
from tests.stopping import crash_before_commit
from tillhouse.errors import BatchOrderError
from tillhouse.incremental.restatement import PublishedSales
from tillhouse.plans.silver import with_bookkeeping

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))


def test_date_correction_restates_only_the_old_and_new_months(spark, tmp_path):
    published = PublishedSales(spark, str(tmp_path))
    published.publish(
        1,
        make_raw_sales_df(
            spark, make_sale("stays"), make_sale("moves", sale_date=str(FEBRUARY))
        ),
    )
    january_files = set(tmp_path.glob(f"months/*{JANUARY}/*"))

    correction_df = make_raw_sales_df(
        spark,
        make_sale("moves", sale_date=str(MARCH), quantity="2"),
        make_sale("stays", quantity="0"),
    )
    with crash_before_commit("editions/batch=2"):
        published.publish(2, correction_df)
    published.publish(2, correction_df)
    assert january_files and set(tmp_path.glob(f"months/*{JANUARY}/*")) == january_files
    assert collect_sorted_rows(published.restatement(2)) == [
        (JANUARY, 1, 1, 119.0, 119.0, 0, False),
        (FEBRUARY, 1, 0, 119.0, 0.0, 1, True),
        (MARCH, 0, 1, 0.0, 238.0, 1, True),
    ]


def test_interrupted_batch_is_published_with_the_next_batch(spark, tmp_path):
    published = PublishedSales(spark, str(tmp_path))
    published.publish(1, make_raw_sales_df(spark, make_sale("A")))
    with crash_before_commit("pending/rows"):
        published.publish(
            3, make_raw_sales_df(spark, make_sale("B", sale_date=str(MARCH)))
        )
    published.publish(4, make_raw_sales_df(spark, make_sale("C", sale_date=str(APRIL))))
    assert collect_as_dict(published.table.read(), "transaction_id", "sale_date") == {
        "A": JANUARY,
        "B": MARCH,
        "C": APRIL,
    }
    assert collect_as_dict(published.restatement(4), "month_start", "restated") == {
        JANUARY: False,
        MARCH: True,
        APRIL: True,
    }
    with pytest.raises(BatchOrderError):
        published.publish(2, make_raw_sales_df(spark, make_sale("D")))
