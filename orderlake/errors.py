"""Exceptions for data problems, as opposed to infrastructure failures."""


class DataError(Exception):
    """The data violates a rule. Retrying the step would fail the same way."""


class ChecksFailed(DataError):
    """One or more data quality checks failed on a table."""


class QualityGateFailed(DataError):
    """There are too many invalid orders to publish revenue."""


class VerificationFailed(DataError):
    """The data a job wrote or published does not match the expected output."""
