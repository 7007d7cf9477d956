"""An incremental hospital data warehouse on Spark, from CSV ingestion to KPI views."""

from wardhouse.session import build_session
from wardhouse.settings import AnomalyLimits, Calendar, RiskBands, Settings

__all__ = [
    "AnomalyLimits",
    "Calendar",
    "RiskBands",
    "Settings",
    "build_session",
]
