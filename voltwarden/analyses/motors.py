"""Load statistics for every drive motor. The running fact table decodes only a vehicle's first motor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, inline

from voltwarden.functions.aggregates import percent
from voltwarden.functions.columns import alias_columns, all_not_null
from voltwarden.functions.units import celsius, newton_metres


def compute_daily_motor_stats(running: DataFrame) -> DataFrame:
    """Compute each numbered motor's daily peaks and its average temperature above the vehicle's coolest motor."""
    torque = newton_metres("motor_torque")
    daily_stats = (
        running.select("vin", col("collect_date").alias("stat_date"), inline("motors"))
        .filter(all_not_null("motor_seq"))
        .groupBy("vin", "stat_date", "motor_seq")
        .agg(
            *alias_columns(
                sample_cnt=count("*"),
                max_motor_speed=F.max("motor_speed"),
                max_torque=F.max(torque),
                braking_share=percent(count_if(torque < 0), count(torque)),
                max_controller_temp=celsius(F.max("controller_temp")),
                max_motor_temp=celsius(F.max("motor_temp")),
                avg_motor_temp=celsius(avg("motor_temp")),
            )
        )
    )
    min_avg_temp = F.min("avg_motor_temp").over(Window.partitionBy("stat_date", "vin"))
    return daily_stats.withColumn(
        "temp_above_coolest", col("avg_motor_temp") - min_avg_temp
    )
