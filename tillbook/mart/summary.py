"""Incremental maintenance of the daily sales summary table."""

from pyspark.sql.functions import expr

from tillbook.functions.times import month_label
from tillbook.reports.sales import sales_by
from tillbook.sources.table import Table


def update_daily_summary(summary: Table, fact: Table) -> None:
    """Update ``summary`` with sales by day and department, reading only the changed month partitions of ``fact``.

    The summary's metadata records which fact files each month was computed from. It can therefore catch up after
    any sequence of fact updates, including ones that remove a day's lines. Rerunning is a no-op.
    """
    summary_manifest = summary.contents()
    fact_manifest = fact.contents()
    previous_sources = summary_manifest.notes.get("fact_sources", {})
    sources = fact_manifest.sources()
    if summary.exists() and previous_sources == sources:
        return
    stale_months = {
        month
        for month in {*previous_sources, *sources}
        if previous_sources.get(month) != sources.get(month)
    }
    daily_sales = sales_by(
        fact_manifest.only(stale_months).read(),
        "order_date_key",
        "department_id",
        rescan=True,
    )
    if summary_manifest.folders:
        daily_sales = daily_sales.unionByName(
            summary_manifest.read().filter(
                ~expr(month_label("order_date_key")).isin(stale_months)
            )
        )
    summary.overwrite(daily_sales, fact_sources=sources)
