"""Exceptions that callers are expected to handle."""


class MissingInputError(FileNotFoundError):
    """Raised when a required table, model or upstream stage output does not exist."""


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. The original exception is chained as the cause."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
