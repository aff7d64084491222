"""Risky driving event types and their driving score penalties."""

from __future__ import annotations

from pyspark.sql import Column

from voltwarden.functions.columns import ColumnOrName, as_column, label

# Display labels for the risk types.
RISK_LABELS = {
    "HARD_BRAKE": "急刹车",
    "HARD_ACCEL": "急加速",
    "SHARP_TURN": "急转弯",
    "SPEEDING": "超速",
    "FATIGUE": "疲劳驾驶",
    "UNBUCKLED": "未系安全带",
}

# Legacy names that older terminals still send.
LEGACY_RISK_ALIASES = {"RAPID_ACCEL": "HARD_ACCEL", "NO_SEATBELT": "UNBUCKLED"}

# Points deducted from the maximum daily score per event. Unlisted types have no penalty.
PERFECT_SCORE = 100.0
PENALTIES = {
    "HARD_BRAKE": 2.0,
    "HARD_ACCEL": 1.5,
    "SPEEDING": 3.0,
    "FATIGUE": 5.0,
    "UNBUCKLED": 1.0,
}


def normalize_risk_type(risk_type: ColumnOrName) -> Column:
    """Map legacy aliases to canonical risk type names. Unknown types pass through unchanged."""
    return label(risk_type, LEGACY_RISK_ALIASES, as_column(risk_type))


def get_risk_label(risk_type: ColumnOrName) -> Column:
    """Return the display label for a risk type. Unknown types pass through unchanged."""
    return label(normalize_risk_type(risk_type), RISK_LABELS, as_column(risk_type))


def is_risk_type(risk_type: ColumnOrName, *names: str) -> Column:
    """Check whether ``risk_type`` matches one of ``names`` or their legacy aliases."""
    legacy_aliases = [
        alias for alias, canonical in LEGACY_RISK_ALIASES.items() if canonical in names
    ]
    return as_column(risk_type).isin(*names, *legacy_aliases)


def penalty(risk_type: ColumnOrName) -> Column:
    """Return the score penalty for one event of this risk type."""
    return label(normalize_risk_type(risk_type), PENALTIES, 0.0)
