"""Highway telematics on Spark: fines, accident alerts and traffic analytics from position reports."""

from milepost.rules import AccidentRule, Enforcement, SlidingWindow, Zone

__all__ = ["AccidentRule", "Enforcement", "SlidingWindow", "Zone"]
