"""Revenue response to booked spend per lead source, and budget optimisation based on it.

Revenue is modelled as a power function of spend, whose exponent is the elasticity. Spend tends to rise in weeks
when sales peak anyway, so each source is compared with the other sources in the same week to control for
seasonality. The data rarely gives a precise elasticity, so the estimate is shrunk towards a prior using precision
weighting. The result is observational, and any plan based on it should be validated with an experiment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import as_eur, round_to_cents, exact_sum
from tillhouse.operators.frames import union_all
from tillhouse.plans.marts import GROWTH_TARGET
from tillhouse.reports.marketing import get_booked_spend
from tillhouse.sources.storage import materialise

# Prior mean (typical short-term advertising elasticity; Sethuraman, Tellis and Briesch, 2011) and standard deviation.
PRIOR_ELASTICITY = 0.12
PRIOR_DEVIATION = 0.1
ELASTICITY_RANGE = (0.01, 0.9)

# Extrapolating the response curves beyond these multiples of the current budgets is unreliable.
BUDGET_FACTOR_RANGE = (0.5, 2.0)

# The grid search covers marginal returns from e^-7 to e^12 euros per euro, in steps of half a percent.
LOG_RETURN_RANGE = (-7, 12)
STEPS_PER_LOG = 200


def fit_response(sales: DataFrame, spend: DataFrame) -> DataFrame:
    """Return revenue, spend, elasticity and `status` for each lead source with sales or booked spend, including null.

    Fitting and planning both use log weekly revenue: its slope is the elasticity, and its mean gives
    `modelled_revenue_eur`, the level of the curve. Outliers are not trimmed, but a mistyped sale has little effect
    on either. The status is `fitted`; `assumed` if too few weeks have both revenue and spend to estimate a standard
    error; `no_revenue` if spend generated no revenue; or `no_spend`.
    """
    weekly_revenue = sales.groupBy(
        "lead_source", F.trunc("sale_date", "week").alias("week")
    ).agg(exact_sum("revenue_eur").alias("revenue"))
    booked_spend = get_booked_spend(spend).select(
        "lead_source", F.trunc("spend_date", "week").alias("week"), "spend_eur"
    )
    weekly_totals = (
        union_all([weekly_revenue, booked_spend])
        .groupBy("lead_source", "week")
        .agg(F.sum("revenue").alias("revenue"), F.sum("spend_eur").alias("spend"))
        .withColumn("usable", F.expr("revenue > 0 AND spend > 0"))
        .withColumn(
            "weeks", F.count_if("usable").over(Window.partitionBy("lead_source"))
        )
    )
    # The slope follows a t distribution with weeks - 2 degrees of freedom; finite variance needs at least five weeks.
    source_stats = (
        _demean_by_source_and_week(weekly_totals)
        .groupBy("lead_source", "weeks")
        .agg(
            as_eur(F.sum("revenue")).alias("revenue_eur"),
            as_eur(F.sum("spend")).alias("spend_eur"),
            round_to_cents(
                F.expr("coalesce(count(ln(revenue)) * exp(avg(ln(revenue))), 0)")
            ).alias("modelled_revenue_eur"),
            F.expr("regr_slope(y, x) AS observed_elasticity"),
            F.expr(
                "sqrt(try_divide(greatest(regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x), 0),"
                " greatest(weeks - 4, 0) * regr_sxx(y, x))) AS standard_error"
            ),
        )
    )
    data_weight = PRIOR_DEVIATION**2 / (
        PRIOR_DEVIATION**2 + F.col("standard_error") ** 2
    )
    adjustment = data_weight * (F.col("observed_elasticity") - PRIOR_ELASTICITY)
    status = (
        F.when(F.col("spend_eur") <= 0, "no_spend")
        .when(F.col("revenue_eur") <= 0, "no_revenue")
        .when(adjustment.isNull(), "assumed")
        .otherwise("fitted")
    )
    elasticity = _clamp(
        PRIOR_ELASTICITY + F.coalesce(adjustment, F.lit(0.0)), ELASTICITY_RANGE
    )
    return source_stats.withColumn("status", status).withColumn(
        "elasticity",
        F.when(F.col("status").isin("fitted", "assumed"), elasticity).otherwise(0.0),
    )


def plan_budgets(response: DataFrame) -> DataFrame:
    """Build two budget plans from the output of `fit_response`, each equalising marginal return across sources.

    `shifted` reallocates budget between sources without increasing total spend. `target` is the cheapest plan that
    reaches the growth target; if none does within `BUDGET_FACTOR_RANGE`, it is the highest-spend plan and
    `target_reached` is false. Both cover the whole budget: spend that generates no revenue is reduced to the lower
    bound of that range, and sources without spend are unchanged.
    """
    marginal_roas_sql = "if(spend_eur > 0, elasticity * modelled_revenue_eur / spend_eur, NULL) AS marginal_roas"
    sources = materialise(response.selectExpr("*", marginal_roas_sql), "response")
    min_step, max_step = (bound * STEPS_PER_LOG for bound in LOG_RETURN_RANGE)
    search_grid = sources.withColumn(
        "step", F.expr(f"explode(sequence({min_step}, {max_step}))")
    )
    spend, revenue = _spend_and_revenue_at_step(F.col("step"))
    plans = search_grid.groupBy("step").agg(
        (F.sum(spend) <= F.sum("spend_eur")).alias("affordable"),
        (F.sum(revenue) >= F.sum("revenue_eur") * float(1 + GROWTH_TARGET)).alias(
            "sufficient"
        ),
    )
    best_steps = plans.selectExpr(
        "min(if(affordable, step, NULL))", "max(if(sufficient, step, NULL))"
    )
    shifted_step, target_step = best_steps.collect()[0]

    plan_columns = {}
    for name, step, fallback in (
        ("shifted", shifted_step, max_step),
        ("target", target_step, min_step),
    ):
        spend, revenue = _spend_and_revenue_at_step(
            F.lit(fallback if step is None else step)
        )
        plan_columns |= {
            f"{name}_spend_eur": round_to_cents(spend),
            f"{name}_revenue_eur": round_to_cents(revenue),
        }
    return sources.withColumns(
        {**plan_columns, "target_reached": F.lit(target_step is not None)}
    )


def _demean_by_source_and_week(weekly_totals: DataFrame) -> DataFrame:
    """Add `x` and `y`: log spend and log revenue, demeaned by source and then by week.

    Source means are subtracted first. Otherwise a very small source would lower the mean of the weeks in which it
    has spend, inflating the apparent spend and revenue of all other sources in those weeks. Weekly means weight
    each source by its number of usable weeks.
    """
    log_columns = {
        "x": F.expr("if(usable, ln(spend), NULL)"),
        "y": F.expr("if(usable, ln(revenue), NULL)"),
    }
    demeaned = weekly_totals.withColumns(log_columns)
    weight = F.when(F.col("usable"), F.col("weeks"))
    for group_key in ("lead_source", "week"):
        window = Window.partitionBy(group_key)
        means = {
            name: F.sum(weight * F.col(name)).over(window) / F.sum(weight).over(window)
            for name in log_columns
        }
        demeaned = demeaned.withColumns(
            {name: F.col(name) - mean for name, mean in means.items()}
        )
    return demeaned


def _spend_and_revenue_at_step(step: Column) -> tuple[Column, Column]:
    """Return a source's spend and revenue at a marginal return of e^(step / STEPS_PER_LOG), within budget bounds."""
    elasticity = F.col("elasticity")
    unclamped_factor = (F.col("marginal_roas") / F.exp(step / STEPS_PER_LOG)) ** (
        1 / (1 - elasticity)
    )
    factor = _clamp(F.coalesce(unclamped_factor, F.lit(1.0)), BUDGET_FACTOR_RANGE)
    return F.col("spend_eur") * factor, F.col("revenue_eur") + F.col(
        "modelled_revenue_eur"
    ) * (factor**elasticity - 1)


def _clamp(value: Column, bounds: tuple[float, float]) -> Column:
    return F.least(F.greatest(value, F.lit(bounds[0])), F.lit(bounds[1]))
