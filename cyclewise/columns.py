"""Column names of the sensor-log data model.

A reading is keyed by ``(unit, cycle)`` and carries three operating settings
and twenty-one sensors, always in this numeric order.
"""

from __future__ import annotations

SETTINGS = ["op1", "op2", "op3"]
SENSORS = [f"sensor{i}" for i in range(1, 22)]

# All 24 measurement columns: the three settings, then sensor1..sensor21.
MEASUREMENTS = SETTINGS + SENSORS

# Sensors dropped by the pruned feature set, beside the three settings:
# these are flat or nearly flat over a run-to-failure life.
PRUNED_AWAY_SENSORS = ["sensor1", "sensor5", "sensor6", "sensor10", "sensor16", "sensor18", "sensor19"]

# The 14 sensors kept by the pruned feature set, in numeric order.
PRUNED_SENSORS = [c for c in SENSORS if c not in PRUNED_AWAY_SENSORS]

KEYS = ["unit", "cycle"]
LABEL = "rul"

# Field order of a headerless text line: keys, settings, then sensors.
TEXT_FIELDS = KEYS + MEASUREMENTS

# Landed-table columns that are not measurements.
NON_MEASUREMENT = ["fleet", "reading_id", "recorded_at", "ingested_at", "source_file"]

CURATED_COLUMNS = ["unit", "cycle", "fleet", "reading_id", "recorded_at", "ingested_at"] + MEASUREMENTS + ["source_file"]


def feature_set(name: str) -> list[str]:
    """Return the named feature list: ``'all'`` (24 columns) or ``'pruned'`` (14 sensors)."""
    if name == "all":
        return list(MEASUREMENTS)
    if name == "pruned":
        return list(PRUNED_SENSORS)
    raise ValueError(f"unknown feature set {name!r}; expected 'all' or 'pruned'")
