"""Data skew tests: partitions stay balanced when one hot key accounts for a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id

from tests.tables import day, create_df, values
from voltwarden.analyses.places import with_region
from voltwarden.dimensions.equipment import (
    build_battery_pack_dim,
    build_charging_pile_dim,
)
from voltwarden.dimensions.vehicles import build_vehicle_snapshots
from voltwarden.facts.alarms import with_fault_details
from voltwarden.facts.battery import with_pack
from voltwarden.facts.charging import with_station
from voltwarden.operators import skew
from voltwarden.operators.skew import (
    UNSALTED,
    Salting,
    skew_aware_join,
    find_hot_keys,
    fits_broadcast,
)
from voltwarden.plans import refreshes
from voltwarden.plans.views import Views
from voltwarden.sources.conversion import with_charger
from voltwarden.sources.inputs import RawInputs

NUM_TASKS = 16


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and AQE disabled, so only the query itself can mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    return session


@pytest.fixture(scope="module")
def rows(cluster):
    return cluster.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    )


def test_hot_keys_include_null_and_exclude_infrequent_keys(rows):
    assert set(find_hot_keys(rows, "key")) == {7, None}
    assert find_hot_keys(rows.filter(lit(False)), "key") == ()


def test_salting_balances_partitions_without_changing_lookup_results(cluster, rows):
    lookup_df = cluster.range(-1, 900).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS found"
    )
    unsalted_df, salted_df = (
        salting.lookup(rows, lookup_df, "key", col("found") < col("id"))
        for salting in (
            UNSALTED,
            Salting(find_hot_keys(rows, "key"), spread_by=("id",)),
        )
    )
    assert values(salted_df) == values(unsalted_df)

    def get_max_partition_rows(df):
        return max(
            values(
                df.groupBy(spark_partition_id()).agg(
                    count(coalesce("found", "id")).alias("n")
                ),
                "n",
            )
        )

    assert get_max_partition_rows(unsalted_df) > 10_000
    assert get_max_partition_rows(salted_df) < 2 * 30_000 / NUM_TASKS


def _measure_largest_task(df):
    """Return the largest partition's row count. Hashing all columns stops the optimiser from pruning the lookup join."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    return max(row[1] for row in partition_stats_df.collect())


@pytest.fixture(params=["broadcast", "salted"])
def either_plan(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_plain_join(cluster, rows, either_plan, how):
    lookup_df = cluster.range(-1, 900).selectExpr(
        "nullif(id, -1) % 500 AS key", "id * 2 AS found"
    )
    assert values(skew_aware_join(rows, lookup_df, ["key"], how)) == values(
        rows.join(lookup_df, "key", how)
    )


def test_fits_broadcast_uses_size_in_bytes(cluster, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    assert fits_broadcast(
        create_df(cluster, "words array<string>", [(["short"],), (None,)])
    )
    assert not fits_broadcast(
        create_df(cluster, "words array<string>", [(["long" * 250],)])
    )


LOOKUPS = {
    "fault": lambda df, raw: with_fault_details(
        df.withColumnRenamed("key", "fault_hex_code"), raw.master("fault")
    ),
    "station": lambda df, raw: with_station(
        df.withColumnRenamed("key", "station_id"), raw.master("station"), "city"
    ),
    "region": lambda df, raw: with_region(
        df.selectExpr("id", "int(key) % 89 AS lat", "int(key) % 97 AS lon"),
        raw["admin_regions"],
    ),
    "supplier": lambda df, raw: build_battery_pack_dim(
        df.selectExpr(
            "string(id) link_id", "key supplier_id", "etl_date dt"
        ).unionByName(raw.master("pack"), True),
        raw.master("supplier"),
    ),
}


@pytest.mark.parametrize("name", LOOKUPS)
def test_lookups_with_hot_key_keep_partitions_balanced(
    cluster, awkward_dir, either_plan, name
):
    skewed_df = cluster.range(30_000, numPartitions=64).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )
    joined_df = LOOKUPS[name](
        skewed_df.withColumn("etl_date", lit(day(2))), RawInputs(cluster, awkward_dir)
    )
    assert _measure_largest_task(joined_df) < 2 * 30_000 / NUM_TASKS


DAILY_JOINS = {
    "owner": lambda views: build_vehicle_snapshots(views.raw),
    "pile": lambda views: build_charging_pile_dim(
        views.raw.master("pile"), views.raw.master("station")
    ),
    "pack": lambda views: with_pack(views.cells, views.raw.master("pack"), UNSALTED),
    "station": lambda views: with_station(
        views.sessions, views.raw.master("station"), "city", salting=UNSALTED
    ),
    "charger": lambda views: with_charger(views.telemetry, views.raw["charge_events"]),
    "station day": refreshes.STATION_OPERATION.build,
    "charging day": refreshes.VEHICLE_CHARGING.build,
    "behavior day": refreshes.VEHICLE_BEHAVIOR.build,
    "alarm day": refreshes.VEHICLE_ALARMS.build,
}


@pytest.mark.parametrize("name", DAILY_JOINS)
def test_oversized_table_is_not_broadcast_despite_small_file_size(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    joined_df = DAILY_JOINS[name](Views(RawInputs(spark, awkward_dir)))
    assert (
        "BroadcastExchange"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )
