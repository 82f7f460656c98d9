"""Report constants.

All domain constants live in one frozen dataclass so that a job can be re-run with a
different period, city list or first week without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# The seven cities the report counts complaints and outages for.
REPORT_CITIES = ("Dammam", "Hafuf", "Jeddah", "Khubar", "Madinah", "Makkah", "Riyadh")

# The radio generations that form report rows.
REPORT_TECHNOLOGIES = ("2G", "3G", "4G", "5G")

# Engineer feedback labels and the network class each one belongs to.
OPTIMIZATION_FEEDBACK = (
    "Add Sector",
    "Congested",
    "Plan Site",
    "Out of Scope",
    "No Network issue",
    "Covered",
    "KPIs are fine",
)
NON_NETWORK_FEEDBACK = ("Missing Information", "Wrong Coordinates")
OPERATION_FEEDBACK = ("Operation issue",)

# Raw complaint technology labels and the generation they map to. A raw "4G" is not
# listed and therefore maps to Unknown.
RAW_TECHNOLOGY_MAP = (
    ("LTE TDD", "4G"),
    ("LTE FDD", "4G"),
    ("2G", "2G"),
    ("3G", "3G"),
    ("5G", "5G"),
)

# Outage fault-type labels, as stored, and the pivot column each one counts into.
# "Decomissioned" is spelled with one "m" in the source data.
FAULT_TYPES = (
    ("client_far_end_faults", "Client/Far End"),
    ("decommissioned_faults", "Decomissioned"),
    ("environment_faults", "Environment"),
    ("hardware_faults", "Hardware"),
    ("isp_faults", "ISP"),
    ("link_faults", "Link"),
    ("mgmt_loss_faults", "Management Loss"),
    ("mdt_violation_faults", "MDT Violation"),
    ("osp_faults", "OSP"),
    ("performance_faults", "Performance"),
    ("power_faults", "Power"),
    ("power_failure_faults", "Power Failure"),
    ("service_faults", "Service"),
    ("software_faults", "Software"),
)

# The twelve fault columns of the report, in their declared order. Power Failure is
# folded into power_faults and Service is not reported.
REPORT_FAULT_COLUMNS = (
    "client_far_end_faults",
    "decommissioned_faults",
    "environment_faults",
    "hardware_faults",
    "isp_faults",
    "link_faults",
    "mgmt_loss_faults",
    "mdt_violation_faults",
    "osp_faults",
    "performance_faults",
    "power_faults",
    "software_faults",
)

PIVOT_FAULT_COLUMNS = tuple(column for column, _ in FAULT_TYPES)

KEY = ("yearweek", "city", "technology")

# Intensity scaling of charted bars: epsilon in the denominator and the shade slope.
INTENSITY_EPSILON = 1e-6
SHADE_SLOPE = 0.7


@dataclass(frozen=True)
class ReportConfig:
    """Constants of the weekly report; the defaults reproduce the production report."""

    cities: tuple[str, ...] = REPORT_CITIES
    technologies: tuple[str, ...] = REPORT_TECHNOLOGIES
    optimization_feedback: tuple[str, ...] = OPTIMIZATION_FEEDBACK
    non_network_feedback: tuple[str, ...] = NON_NETWORK_FEEDBACK
    operation_feedback: tuple[str, ...] = OPERATION_FEEDBACK
    raw_technology_map: tuple[tuple[str, str], ...] = RAW_TECHNOLOGY_MAP
    # Complaint period: 2024 from its week 07 (Monday 2024-02-12) through all of 2025.
    period_start: date = date(2024, 2, 12)
    period_end: date = date(2026, 1, 1)
    # First week key of the report, compared as text; there is no upper bound.
    first_week: str = "202453"
    preferred_technology: str = "4G"
    fault_types: tuple[tuple[str, str], ...] = field(default=FAULT_TYPES)

    def __post_init__(self) -> None:
        if not (len(self.first_week) == 6 and self.first_week.isdigit()):
            raise ValueError(f"first_week must be a YYYYWW key, got {self.first_week!r}")
        if not 0 <= int(self.first_week[4:]) <= 53:
            raise ValueError(f"first_week has no week {self.first_week[4:]}")
        if self.period_start >= self.period_end:
            raise ValueError("period_start must come before period_end")
        if not self.cities or not self.technologies:
            raise ValueError("cities and technologies must not be empty")

    @property
    def counted_classes(self) -> tuple[str, ...]:
        """Network classes whose complaints are counted."""
        return ("Optimization", "Operation")


DEFAULT_CONFIG = ReportConfig()
