"""Currency translation from local to group currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import money_total
from marginflow.operators.columns import aggregate_by
from marginflow.operators.joins import lookup_small
from marginflow.sources.inputs import sheet


def get_period_exchange_rates(sheets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the group exchange rate on each period's first day, using the highest if duplicated.

    Periods with no rate on that day are omitted; there is no fallback to another date.
    """
    quotes = sheet(sheets, "fx").filter(
        (F.col("from_currency") == rules.LOCAL_CURRENCY)
        & (F.col("to_currency") == rules.GROUP_CURRENCY)
        & (F.col("exchange_rate_type") == rules.GROUP_RATE_TYPE)
    )
    period_starts = calendar.selectExpr("fisc_per", "period_start AS valid_date")
    period_rates = lookup_small(quotes, period_starts, ["valid_date"], "inner")
    return aggregate_by(period_rates, ["fisc_per"], exchange_rate="max(exchange_rate)")


def translate_customer_revenue(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum billed revenue per period and customer, in local and group currency."""
    totals = aggregate_by(
        records, ["fisc_per", "customer"], amount_lc=money_total("revenue")
    )
    return lookup_small(totals, rates, ["fisc_per"]).selectExpr(
        *totals.columns,
        "exchange_rate",
        "double(amount_lc) * exchange_rate AS amount_gc"
    )
