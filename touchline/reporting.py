"""Job run metrics, logged to the `touchline` logger."""

from __future__ import annotations

import logging

logger = logging.getLogger("touchline")


def log_metrics(subject: str, **figures: object) -> None:
    """Log metrics on one line and attach `subject` and `figures` to the log record for handlers."""
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    logger.info(
        "%s: %s", subject, message, extra={"subject": subject, "figures": figures}
    )
