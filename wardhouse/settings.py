"""Business parameters of the warehouse, defaulting to the hospital's standard values."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardhouse.feeds import FEEDS, Feed


@dataclass(frozen=True)
class Calendar:
    """A date range. The fact table excludes appointments outside the warehouse's calendar."""

    start: date = date(2024, 1, 1)
    days: int = 1_000

    @property
    def end(self) -> date:
        """The last date in the calendar (inclusive)."""
        return self.start + timedelta(days=self.days - 1)

    def covers(self, date_col: str) -> Column:
        return expr(
            f"{date_col} >= DATE '{self.start}' AND {date_col} <= DATE '{self.end}'"
        )


@dataclass(frozen=True)
class AnomalyLimits:
    """Anomaly thresholds. A value is anomalous if it is strictly above its threshold."""

    bill_amount: int = 10_000
    doctor_day_appointments: int = 5
    patient_appointments: int = 10


@dataclass(frozen=True)
class RiskBands:
    """Thresholds that the risk views use to assign risk levels."""

    high_above_visits: int = 8
    high_above_revenue: int = 10_000
    medium_from_visits: int = 4
    high_above_day_billing: int = 5_000


@dataclass(frozen=True)
class Settings:
    """Operator-configurable warehouse settings."""

    feeds: tuple[Feed, ...] = FEEDS
    calendar: Calendar = Calendar()
    limits: AnomalyLimits = AnomalyLimits()
    risk_bands: RiskBands = RiskBands()
    # Number of buckets for the patient and fact tables, fixed when the warehouse is created.
    buckets: int = 16
