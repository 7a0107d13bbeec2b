"""Exception that distinguishes invalid input from unexpected job failures."""

from __future__ import annotations

from pyspark.sql import DataFrame


class InvalidInputError(RuntimeError):
    """Raised when input is missing or fails validation. ``report`` holds any validation results."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report
