"""Run parameters shared by the jobs, with the project's defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Params:
    """Tunable knobs of the incident correlation and the quality gates.

    lookback_hours: length of the half-open window before an incident opens.
    severities: incident severities in scope for the correlation mart.
    min_resolution_rate: share of incidents that must resolve to a device.
    reprocess_hours: stored hours re-aggregated by the incremental rollups.
    """

    lookback_hours: int = 1
    severities: tuple[str, ...] = field(default=("S1", "S2"))
    min_resolution_rate: float = 0.80
    reprocess_hours: int = 3
    elevated_utilization_pct: float = 80.0


DEFAULTS = Params()

# Freshness thresholds of the telemetry sources, in hours.
FRESHNESS_WARN_HOURS = 12
FRESHNESS_ERROR_HOURS = 24
