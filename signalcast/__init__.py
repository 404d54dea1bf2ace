"""Hourly market signals and next-hour price-movement forecasts on Apache Spark."""

from signalcast.period import Period
from signalcast.session import build_session

__all__ = ["Period", "build_session"]
