"""The dashboard extract: aggregates for all fifteen panels in one long-format table.

Each row holds one `metric` for one `label` on one panel. Fourteen panels have rows for every combination of the
dashboard filters, identified by `filters_off` and the four filter columns; data completeness and the GDPR status
have unfiltered rows only. The extract is built from a single snapshot of the lake and published in a single
write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import as_eur, exact_sum, safe_divide
from tillhouse.operators.frames import create_label_df, sum_columns, union_all
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.plans import marts
from tillhouse.privacy.audit import (
    LEAK_CHECKS,
    scan_text_values,
    finding_counts,
    get_known_identifiers,
    mask_texts,
)
from tillhouse.reports.board import format_risk_insights
from tillhouse.reports.sales import (
    FILTER_BITS,
    SALE_FILTERS,
    collect_member_cells,
    additive_kpi_aggs,
    explode_member_filter_combinations,
    expand_grouping_sets,
)
from tillhouse.sources.storage import materialise

PANELS = (
    "monthly_revenue",
    "revenue_by_channel",
    "revenue_by_payment",
    "wholesale_vs_retail",
    "processing_times",
    "cac_and_roas",
    "spend_vs_revenue",
    "growth_target",
    "alert_breakdown",
    "kpi_health",
    "feedback",
    "customer_quadrants",
    "delay_alerts",
    "insights",
    "gdpr_status",
)

# Maps each sales breakdown used by the panels to the SQL expression for its row labels.
SALES_BREAKDOWNS = {
    "total": "'all sales'",
    "month": "format_string('%d-%02d', year, month)",
    "channel": "channel",
    "payment": "payment_method",
    "customer_type": "if(is_wholesale, 'Wholesale', 'Retail')",
    "days": "string(processing_time_days)",
    "stars": "string(customer_feedback)",
    "alerting_days": "if(alerts > 0, string(processing_time_days), 'below threshold')",
}
CUSTOMER_BREAKDOWNS = {
    "total": SALES_BREAKDOWNS["total"],
    "lead_source": "lead_source",
    "quadrant": "quadrant",
}

# The nine metrics in the board's KPI strip.
KPI_STRIP = (
    "revenue_eur",
    "orders",
    "avg_order_eur",
    "return_rate",
    "avg_processing_days",
    "oos_skus",
    "roas",
    "avg_clv_eur",
    "wholesale_share",
)

# Maps each metric panel to its breakdown and the metrics it displays.
FILTERED_PANELS = {
    "monthly_revenue": ("month", ["revenue_eur", "orders"]),
    "revenue_by_channel": ("channel", ["revenue_eur", "orders"]),
    "revenue_by_payment": ("payment", ["revenue_eur", "orders"]),
    "wholesale_vs_retail": ("customer_type", ["revenue_eur", "orders"]),
    "processing_times": ("days", ["orders"]),
    "cac_and_roas": (
        "lead_source",
        ["revenue_eur", "unique_customers", "cac_eur", "roas"],
    ),
    "spend_vs_revenue": ("lead_source", ["simulated_spend_eur", "revenue_eur"]),
    "growth_target": (
        "lead_source",
        ["baseline_revenue_eur", "uplift_15pct_eur", "incremental_eur"],
    ),
    "alert_breakdown": ("channel", ["alerts", "alert_rate"]),
    "kpi_health": ("total", [*KPI_STRIP, "avg_feedback", "alerts", "alert_rate"]),
    "feedback": ("stars", ["orders"]),
    "customer_quadrants": (
        "quadrant",
        ["unique_customers", "customer_share", "revenue_eur"],
    ),
    "delay_alerts": ("alerting_days", ["alerts", "revenue_eur"]),
}

INPUT_TABLES = (
    "fact_sales",
    "dim_date",
    "dim_customers",
    "analytics_inventory",
    "analytics_clv_cac",
)

ALL_FILTERS_OFF = sum(FILTER_BITS.values())

# Columns with free text entered at the point of sale, which may accidentally contain PII such as names or addresses.
SOURCE_TEXT_COLUMNS = ("state_full", "channel", "label")

_FILTER_KEYS = ["filters_off", *FILTER_BITS]
_BREAKDOWN_KEYS = [*_FILTER_KEYS, "breakdown", "label"]
_SALE_COLUMNS = [
    *FILTER_BITS,
    "month",
    "customer_key",
    "quadrant",
    "product_key",
    "payment_method",
    "lead_source",
    "revenue_eur",
    "return_status",
    "processing_time_days",
    "customer_feedback",
]


def build_dashboard_extract(
    tables: Mapping[str, DataFrame], raw_sales: DataFrame, crm: DataFrame | None = None
) -> DataFrame:
    """Build the dashboard extract from the `INPUT_TABLES`, keyed by name.

    The first fourteen panels are scanned for PII from `raw_sales` and `crm`. Matches are masked, and counted on
    the fifteenth panel. Quadrants and stock-out flags are based on all sales, regardless of the filters.
    """
    aggregates = materialise(_lines(tables), "panel-lines")
    panels = union_all(
        [
            _build_metric_panels(aggregates),
            _build_insights_panel(aggregates, raw_sales.count()),
        ]
    )

    scan_results = scan_text_values(
        {"extract": aggregates.select(*SOURCE_TEXT_COLUMNS)},
        get_known_identifiers(raw_sales, crm),
    )
    leaks = materialise(scan_results.filter(" OR ".join(LEAK_CHECKS)), "leaks")
    gdpr_status = (
        leaks.agg(*finding_counts())
        .unpivot([], list(LEAK_CHECKS), "label", "findings")
        .selectExpr(
            "'gdpr_status' AS panel",
            f"{ALL_FILTERS_OFF} AS filters_off",
            "label",
            "'findings' AS metric",
            "double(findings) AS value",
            "if(findings = 0, 'PASS', 'MASKED') AS note",
        )
    )
    if not leaks.isEmpty():
        panels = mask_texts(panels, SOURCE_TEXT_COLUMNS, leaks)

    panel_numbers = create_label_df(
        panels.sparkSession, panel=PANELS, panel_no=range(1, len(PANELS) + 1)
    )
    extract = union_all([panels, gdpr_status]).join(panel_numbers, "panel")
    return extract.select(
        F.col("panel_no").cast("int"),
        "panel",
        *_FILTER_KEYS,
        "label",
        "metric",
        "value",
        "note",
    )


def _lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate counts and totals by filter combination, breakdown and label."""
    fact = tables["fact_sales"]
    customers = tables["dim_customers"].join(
        tables["analytics_clv_cac"], "customer_key"
    )
    customer_lookup = Lookup(
        materialise(
            customers.select("customer_key", "state_full", "quadrant"), "customers"
        ),
        "customer_key",
    )
    # The date dimension is safe to broadcast because its size is bounded by the calendar.
    joined = join_lookups(fact, customer_lookup, spread_by="transaction_id").join(
        F.broadcast(tables["dim_date"]), "date_key"
    )
    # Materialise so that each aggregation below does not repeat the shuffle for the fact-to-customer join.
    sales = materialise(joined.select(*_SALE_COLUMNS), "panel-sales")
    metrics = union_all(
        [
            _aggregate_sales_metrics(sales, marts.build_alert_predicate(fact)),
            _aggregate_customer_metrics(sales),
            _aggregate_product_metrics(sales, tables["analytics_inventory"]),
        ]
    )
    return metrics.groupBy(*_BREAKDOWN_KEYS).agg(
        *sum_columns(*metrics.drop(*_BREAKDOWN_KEYS).columns)
    )


def _aggregate_sales_metrics(sales: DataFrame, alert_predicate: Column) -> DataFrame:
    """Pre-aggregate the additive sales measures, then roll them up to every breakdown and filter combination."""
    group_cols = [
        *FILTER_BITS,
        "month",
        "payment_method",
        "processing_time_days",
        "customer_feedback",
    ]
    pre_aggregated = sales.groupBy(*group_cols).agg(
        *additive_kpi_aggs(),
        exact_sum("if(is_wholesale, revenue_eur, 0)").alias("wholesale"),
        F.count_if(alert_predicate).alias("alerts"),
        F.sum("processing_time_days").alias("days"),
        F.count("processing_time_days").alias("timed"),
        F.sum("customer_feedback").alias("stars"),
        F.count("customer_feedback").alias("rated"),
    )
    measure_cols = pre_aggregated.drop(*group_cols).columns
    # Include all four quadrants in every filter combination, even those with no customers.
    quadrant = F.explode(F.lit(list(marts.QUADRANTS.values())))
    empty_quadrants = pre_aggregated.select(
        *FILTER_BITS, F.lit("quadrant").alias("breakdown"), quadrant.alias("label")
    )
    labelled = union_all(
        [
            pre_aggregated.selectExpr(
                *FILTER_BITS, *measure_cols, _stack_breakdowns_sql(SALES_BREAKDOWNS)
            ),
            empty_quadrants,
        ]
    )
    return expand_grouping_sets(
        labelled.groupBy(*FILTER_BITS, "breakdown", "label").agg(
            *sum_columns(*measure_cols)
        )
    )


def _aggregate_customer_metrics(sales: DataFrame) -> DataFrame:
    """Compute exact distinct customer counts and revenue.

    Each customer belongs to one state and one quadrant, so the counts are additive across those dimensions.
    """
    customers = collect_member_cells(
        sales,
        ["customer_key", "state_full", "quadrant"],
        [*SALE_FILTERS, "lead_source"],
    )

    def unpivot_breakdowns(df: DataFrame, *breakdowns: str) -> DataFrame:
        stacked = df.selectExpr(
            "*",
            _stack_breakdowns_sql(
                {name: CUSTOMER_BREAKDOWNS[name] for name in breakdowns}
            ),
        )
        return stacked.filter("label IS NOT NULL").drop("lead_source", "quadrant")

    def count_customers(df: DataFrame, label_col: str) -> DataFrame:
        state_counts = df.groupBy(*_FILTER_KEYS, label_col).agg(
            F.count("*").alias("unique_customers")
        )
        return expand_grouping_sets(state_counts, ["state_full"])

    revenue = sales.groupBy(*FILTER_BITS, "lead_source", "quadrant").agg(
        exact_sum("revenue_eur").alias("revenue")
    )
    return union_all(
        [
            unpivot_breakdowns(
                count_customers(
                    explode_member_filter_combinations(customers, SALE_FILTERS),
                    "quadrant",
                ),
                "total",
                "quadrant",
            ),
            unpivot_breakdowns(
                count_customers(
                    explode_member_filter_combinations(
                        customers, SALE_FILTERS, "lead_source"
                    ),
                    "lead_source",
                ),
                "lead_source",
            ),
            unpivot_breakdowns(
                expand_grouping_sets(revenue), "lead_source", "quadrant"
            ),
        ]
    )


def _aggregate_product_metrics(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    oos_flags = inventory.groupBy("product_key").agg(
        F.bool_or("oos_risk").alias("flagged")
    )
    sold_products = collect_member_cells(
        sales, ["product_key"], list(FILTER_BITS)
    ).join(oos_flags, "product_key")
    sku_counts = (
        explode_member_filter_combinations(sold_products, list(FILTER_BITS))
        .groupBy(*_FILTER_KEYS)
        .agg(F.count("*").alias("active_skus"), F.count_if("flagged").alias("oos_skus"))
    )
    return sku_counts.selectExpr(
        "*", _stack_breakdowns_sql({"total": SALES_BREAKDOWNS["total"]})
    )


def _stack_breakdowns_sql(breakdowns: Mapping[str, str]) -> str:
    stack_args = ", ".join(
        f"'{name}', {label_sql}" for name, label_sql in breakdowns.items()
    )
    return f"stack({len(breakdowns)}, {stack_args}) AS (breakdown, label)"


def _build_metric_panels(aggregates: DataFrame) -> DataFrame:
    with_revenue = aggregates.fillna(0, ["unique_customers"]).withColumn(
        "revenue_eur", as_eur("revenue")
    )
    with_targets = marts.with_growth_target(marts.with_assumed_spend(with_revenue))

    def sum_over_breakdown(breakdown: str, col_name: str) -> Column:
        return F.sum(F.when(F.col("breakdown") == breakdown, F.col(col_name))).over(
            Window.partitionBy(*_FILTER_KEYS)
        )

    overall_roas = safe_divide(
        "revenue_eur",
        F.round(sum_over_breakdown("lead_source", "simulated_spend_eur"), 2),
    )
    with_ratios = with_targets.withColumns(
        {
            "avg_order_eur": safe_divide("revenue", "priced"),
            "return_rate": safe_divide("returns", "orders"),
            "alert_rate": safe_divide("alerts", "orders"),
            "avg_processing_days": safe_divide("days", "timed"),
            "avg_feedback": safe_divide("stars", "rated"),
            "wholesale_share": safe_divide(as_eur("wholesale"), "revenue"),
            "avg_clv_eur": safe_divide("revenue_eur", "unique_customers"),
            "customer_share": safe_divide(
                "unique_customers", sum_over_breakdown("total", "unique_customers")
            ),
            "roas": F.when(F.col("breakdown") == "total", overall_roas).otherwise(
                F.col("roas")
            ),
        }
    )
    stack_rows = [
        f"'{breakdown}', '{panel}', '{metric}', double({metric})"
        for panel, (breakdown, metrics) in FILTERED_PANELS.items()
        for metric in metrics
    ]
    strategy_cases = " ".join(
        f"WHEN '{quadrant}' THEN '{text}'"
        for quadrant, text in marts.QUADRANT_STRATEGIES.items()
    )
    return (
        with_ratios.selectExpr(
            *_BREAKDOWN_KEYS,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (shown_for, panel, metric, value)",
        )
        .filter("shown_for = breakdown")
        .withColumn(
            "note",
            F.expr(
                f"if(breakdown = 'quadrant', CASE label {strategy_cases} END, NULL)"
            ),
        )
        .drop("shown_for", "breakdown")
    )


def _build_insights_panel(aggregates: DataFrame, raw_row_count: int) -> DataFrame:
    totals = (
        aggregates.filter("breakdown = 'total'")
        .fillna(0, ["stars"])
        .selectExpr("*", f"{raw_row_count}L AS raw_rows")
    )
    insights = format_risk_insights(totals, *_FILTER_KEYS).filter(
        f"topic != 'completeness' OR filters_off = {ALL_FILTERS_OFF}"
    )
    return insights.selectExpr(
        "'insights' AS panel",
        *_FILTER_KEYS,
        "topic AS label",
        "'kpi_value' AS metric",
        "kpi_value AS value",
        "sentence AS note",
    )
