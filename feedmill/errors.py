"""Exceptions raised for invalid input data."""

from __future__ import annotations

from collections.abc import Sequence


class SchemaViolation(ValueError):
    """Raised when a record violates the schema and the job is configured to fail instead of quarantining it."""

    def __init__(self, fields: Sequence[str], record: object):
        super().__init__(f"{', '.join(fields)} missing or mistyped in: {record}")
        self.fields = list(fields)


class MalformedFileError(ValueError):
    """Raised when a file read in strict mode contains an invalid line."""

    def __init__(self, file_name: str, line_no: int, reason: str):
        super().__init__(f"Line {line_no} of {file_name} is not sound: {reason}.")
        self.file_name = file_name
        self.line_no = line_no
        self.reason = reason
