"""Distributed isolation-forest detector with cause attribution for hourly telemetry."""

from orderpulse.detector.model import DetectorError, DetectorModel

__all__ = ["DetectorError", "DetectorModel"]
