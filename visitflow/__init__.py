"""Outpatient reporting on PySpark: compute, deliver, receive and analyse daily facility reports."""

__version__ = "0.1.0"
