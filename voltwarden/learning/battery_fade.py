"""Forecast each battery's state of health (SOH) from its historical trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, unix_date

from voltwarden.facts.samples import build_samples
from voltwarden.functions.columns import alias_columns, all_not_null
from voltwarden.functions.units import percentage

MIN_DAYS = 5
HORIZON_DAYS = 90


def forecast_soh_fade(telemetry: DataFrame) -> DataFrame:
    """Fit a linear regression to each vehicle's daily mean SOH and predict it on the last date and 90 days later.

    Days are weighted equally, regardless of sample count. All vehicles are fitted in a single aggregation.
    """
    daily_soh_df = (
        build_samples(telemetry, "soh")
        .filter(all_not_null("soh"))
        .groupBy("vin", "collect_date")
        .agg(percentage(avg("soh")).alias("soh"))
    )
    epoch_day = unix_date("collect_date")
    slope = regr_slope("soh", epoch_day)
    current_soh = avg("soh") + slope * (F.max(epoch_day) - avg(epoch_day))
    forecast_soh = current_soh + slope * HORIZON_DAYS
    return (
        daily_soh_df.groupBy("vin")
        .agg(
            *alias_columns(
                day_cnt=count("*"),
                last_date=F.max("collect_date"),
                soh_now=current_soh,
                soh_in_90_days=forecast_soh,
            )
        )
        .filter(col("day_cnt") >= MIN_DAYS)
    )
