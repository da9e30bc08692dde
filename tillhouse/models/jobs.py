"""Model job entry points. Each takes a Spark session and a source directory.

Predictive jobs train on sales before `today` and return predictions for the following period, alongside actuals
where available, so every run also serves as a holdout evaluation.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import risks
from tillhouse.models.attribution import attribute_conversions
from tillhouse.models.forecast import forecast_demand
from tillhouse.models.identity import resolve_identities
from tillhouse.models.response import fit_response, plan_budgets
from tillhouse.models.segments import segment_customers
from tillhouse.plans.lake import Lake

logger = logging.getLogger(__name__)

LAST_QUARTER = date(2025, 10, 1)
LAST_HALF_YEAR = date(2025, 7, 1)


def demand_forecast(
    spark: SparkSession, source_dir: str, today: date = LAST_QUARTER
) -> DataFrame:
    """Forecast each SKU's units for the next four weeks to support replenishment planning."""
    return forecast_demand(Lake(spark, source_dir).sales(), today)


def return_risk_model(
    spark: SparkSession,
    source_dir: str,
    today: date = LAST_QUARTER,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the return risk model, save it to a new directory, and score the holdout sales."""
    lake = Lake(spark, source_dir)
    catalog = lake.source("product_catalog")
    training_sales, holdout_sales = _split_by_date(lake.sales(), today)
    model = _save_model(
        risks.fit_return_model(training_sales, catalog),
        model_dir or lake.new_folder("return_model"),
    )
    return risks.score_returns(holdout_sales, catalog, model)


def score_return_risk(
    spark: SparkSession, source_dir: str, model_dir: str
) -> DataFrame:
    """Score all sales in `source_dir` with a saved return risk model."""
    lake = Lake(spark, source_dir)
    return risks.score_returns(
        lake.sales(), lake.source("product_catalog"), PipelineModel.load(model_dir)
    )


def delay_risk_model(
    spark: SparkSession,
    source_dir: str,
    today: date = LAST_QUARTER,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the delay risk model, save it to a new directory, and score the holdout sales.

    An order counts as delayed if it takes nine days or more.
    """
    lake = Lake(spark, source_dir)
    training_sales, holdout_sales = _split_by_date(lake.sales(), today)
    model = _save_model(
        risks.fit_delay_model(training_sales),
        model_dir or lake.new_folder("delay_model"),
    )
    return risks.score_delays(holdout_sales, model)


def score_delay_risk(spark: SparkSession, source_dir: str, model_dir: str) -> DataFrame:
    """Score all sales in `source_dir` with a saved delay risk model."""
    return risks.score_delays(
        Lake(spark, source_dir).sales(), PipelineModel.load(model_dir)
    )


def churn_risk_model(
    spark: SparkSession, source_dir: str, today: date = LAST_HALF_YEAR
) -> DataFrame:
    """Score each customer's risk of not buying again within six months."""
    sales = Lake(spark, source_dir).sales()
    return risks.score_churn(sales, today, risks.fit_churn_model(sales, today))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(Lake(spark, source_dir).sales())


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts linked by CRM merges or shared email addresses, and sum each group's revenue."""
    lake = Lake(spark, source_dir)
    return resolve_identities(lake.sales(), lake.source("crm_customers"))


def multi_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute web purchases to lead sources in proportion to their removal effects."""
    return attribute_conversions(Lake(spark, source_dir).source("web_traffic"))


def marketing_response_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model the revenue response to spend per lead source, and plan budgets towards the growth target."""
    lake = Lake(spark, source_dir)
    return plan_budgets(fit_response(lake.sales(), lake.source("marketing_spend")))


def _split_by_date(sales: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    return sales.filter(F.col("sale_date") < cutoff_date), sales.filter(
        F.col("sale_date") >= cutoff_date
    )


def _save_model(model: PipelineModel, path: str) -> PipelineModel:
    model.save(path)
    logger.info("Stored the model at %s", path)
    return model
