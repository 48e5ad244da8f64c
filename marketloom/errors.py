"""Exceptions for invalid input, failed output verification and incomplete runs."""

from collections.abc import Iterable, Mapping


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(f"missing columns: {', '.join(self.columns)}")


class VerificationError(RuntimeError):
    """Raised when the written data does not match the expected result."""


class IncompleteRunError(RuntimeError):
    """Raised when a job finishes but some of its months, tables or categories failed."""

    def __init__(self, failures: Mapping[object, str]):
        self.failures = dict(failures)
        super().__init__(
            "; ".join(f"{unit}: {reason}" for unit, reason in failures.items())
        )


def verify_row_count(dataset_name: str, expected: int, actual: int) -> None:
    """Raise :class:`VerificationError` if the actual row count differs from the expected count."""
    if expected != actual:
        raise VerificationError(
            f"{dataset_name}: expected {expected} rows, found {actual}"
        )
