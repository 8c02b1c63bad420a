"""Exceptions that abort a job. Each describes what an operator must fix before rerunning it."""

from __future__ import annotations

from typing import Any


class JobFailed(Exception):
    """A job failed because of a data error. ``report`` holds its results up to the failure."""

    def __init__(self, message: str, report: Any = None) -> None:
        super().__init__(message)
        self.report = report


class NoFlightFilesFound(JobFailed):
    """A dated folder holds no flight file."""


class AirportFileRejected(JobFailed):
    """The airport file has missing columns or malformed values; nothing was written."""


class FlightFileRejected(JobFailed):
    """A flight file failed validation; earlier files remain loaded."""


class StagingValidationFailed(JobFailed):
    """The staged rows of a folder did not pass the staging checks."""


class KeyTestsFailed(JobFailed):
    """A stored fact table has null or duplicate keys."""
