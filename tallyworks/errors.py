"""Exceptions raised to stop a job from publishing incorrect or partial results."""


class DataCheckError(RuntimeError):
    """A table failed a consistency check, so it was not published."""


class SizeLimitError(RuntimeError):
    """Data that must fit on a single machine, such as a label's distinct classes, exceeded its size limit."""


class ConvergenceError(RuntimeError):
    """Model fitting did not converge within the iteration limit."""


def require(condition: bool, message: str) -> None:
    """Raise ``DataCheckError`` with ``message`` unless ``condition`` holds."""
    if not condition:
        raise DataCheckError(message)
