"""Exceptions raised by jobs for missing or invalid input."""


class MissingInputError(FileNotFoundError):
    """One or more job inputs do not exist."""

    def __init__(self, paths: list[str]):
        super().__init__(f"missing input: {', '.join(paths)}")
        self.paths = paths


class SchemaError(ValueError):
    """An input is missing columns required by its declared schema."""


class ValidationError(ValueError):
    """A table failed a blocking validation check."""
