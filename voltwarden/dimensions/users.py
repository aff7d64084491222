"""User dimension. Names, phone numbers and ID numbers are masked in every output of this module."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, substring

from voltwarden.functions.columns import (
    UNKNOWN,
    bucketize,
    hash_key,
    label,
    alias_columns,
    fill_null,
    fill_unknown,
)
from voltwarden.functions.masks import mask_middle, mask_name
from voltwarden.operators.history import OPEN_END, build_history, extend_history
from voltwarden.sources.inputs import first_snapshot_day
from voltwarden.sources.warehouse import TableSpec

USERS = TableSpec(
    "dim_user_daily",
    "Versions of each user; a new one opens when their age, gender, licence or city changes.",
    """user_sk string, user_id string, user_name_mask string, gender string, age int, age_group string,
    license_level string, register_city string, start_date date, end_date date""",
)

TRACKED_COLUMNS = ("gender", "age", "license_level", "register_city")
UNKNOWN_AGE = -1

# Display labels: male, female, unknown.
GENDER_LABELS = {1: "男", 2: "女"}
UNKNOWN_GENDER = "未知"

# Age bands as (inclusive upper bound, label). The initial load uses coarser bands than the history.
AGE_BANDS = [
    (UNKNOWN_AGE, UNKNOWN),
    (17, "<18"),
    (25, "18-25"),
    (35, "26-35"),
    (45, "36-45"),
    (60, "46-60"),
]
FIRST_DAY_AGE_BANDS = [(19, "<20"), (30, "20-30"), (40, "31-40")]


def _decode_gender() -> Column:
    return label("gender", GENDER_LABELS, UNKNOWN_GENDER).alias("gender")


def _fill_profile_nulls() -> list[Column]:
    return alias_columns(
        age=fill_null("age", UNKNOWN_AGE),
        register_city=fill_unknown("register_city"),
        license_level=fill_unknown("license_level"),
    )


def _with_surrogate_key(versions: DataFrame) -> DataFrame:
    return versions.withColumn("user_sk", hash_key("user_id", "start_date"))


def mask_users(snapshots: DataFrame) -> DataFrame:
    """Prepare user snapshots for sharing by masking PII and filling null profile fields."""
    masked_columns = alias_columns(
        user_name_mask=mask_name("user_name"),
        phone_mask=mask_middle("phone_no", head=3, tail=4),
        id_mask=mask_middle("id_no", head=4, tail=2),
    )
    return snapshots.select("user_id", "dt", *masked_columns, *_fill_profile_nulls())


def build_initial_users(snapshots: DataFrame) -> DataFrame:
    """Build one current version per user from the earliest snapshot, preserving null age, license and city."""
    first_snapshot = snapshots.filter(col("dt") == first_snapshot_day(snapshots))
    return _with_surrogate_key(
        first_snapshot.select(
            "user_id",
            "age",
            "license_level",
            "register_city",
            _decode_gender(),
            *alias_columns(
                user_name_mask=concat(substring("user_name", 1, 1), lit("**")),
                age_group=fill_unknown(
                    bucketize("age", FIRST_DAY_AGE_BANDS, above=">40")
                ),
                start_date="dt",
                end_date=lit(OPEN_END),
            ),
        )
    )


def clean_user_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one cleaned row per user and snapshot date (``start_date``)."""
    return snapshots.select(
        "user_id",
        _decode_gender(),
        *_fill_profile_nulls(),
        *alias_columns(user_name_mask=mask_name("user_name"), start_date="dt"),
    ).withColumn("age_group", bucketize("age", AGE_BANDS, above=">60"))


def build_user_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 user history from scratch using all given snapshots."""
    return _with_surrogate_key(
        build_history(clean_user_snapshots(snapshots), "user_id", TRACKED_COLUMNS)
    )


def merge_users(history: DataFrame, snapshots: DataFrame, since: date) -> DataFrame:
    """Merge snapshots into the existing history. ``snapshots`` must contain every snapshot from ``since`` onward."""
    return _with_surrogate_key(
        extend_history(
            history.drop("user_sk"),
            clean_user_snapshots(snapshots),
            "user_id",
            TRACKED_COLUMNS,
            since,
        )
    )
