"""Marts to reports: compute dashboard metrics using only the stored marts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.shaping import union_all
from tallyhouse.plans import reports
from tallyhouse.sources.warehouse import Warehouse


class _Report(NamedTuple):
    mart: str
    compute: Callable[[DataFrame], DataFrame]
    label: str
    measure: str


REPORTS = {
    "report_kpi_cards": _Report(
        "executive_kpi_mart", reports.kpi_cards, "kpi", "kpi_value"
    ),
    "report_monthly_trend": _Report(
        "transaction_trend_mart", reports.monthly_trend, "month_start", "transactions"
    ),
    "report_payment_methods": _Report(
        "payment_behavior_mart",
        reports.payment_methods,
        "payment_method",
        "transactions",
    ),
    "report_segment_failures": _Report(
        "payment_behavior_mart",
        reports.segment_failures,
        "time_segment",
        "failure_rate_sum",
    ),
    "report_top_categories": _Report(
        "merchants_mart", reports.top_categories, "merchant_category", "gmv"
    ),
    "report_segment_volume": _Report(
        "payment_behavior_mart", reports.segment_volume, "time_segment", "transactions"
    ),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute one report with all columns. Reads only its mart and raises if that is missing."""
    return REPORTS[name].compute(warehouse.read("gold", REPORTS[name].mart))


def dashboard(warehouse: Warehouse, names: Sequence[str] = tuple(REPORTS)) -> DataFrame:
    """Return ``label``, ``measure`` and ``position`` for each card or bar in the named reports."""

    def get_chart_data(name: str) -> DataFrame:
        report_df = run_report(warehouse, name)
        position = col("position") if "position" in report_df.columns else lit(None)
        return report_df.select(
            lit(name).alias("report"),
            col(REPORTS[name].label).cast("string").alias("label"),
            col(REPORTS[name].measure).cast("double").alias("measure"),
            position.cast("int").alias("position"),
        )

    return union_all(map(get_chart_data, names))
