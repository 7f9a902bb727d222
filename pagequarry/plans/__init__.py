"""Batch jobs. Each takes a session and paths, validates its inputs, writes its outputs and returns its metrics."""

import logging

JobMetrics = dict[str, object]


def report(job: str, **metrics: object) -> JobMetrics:
    """Log a job's metrics and return them."""
    logging.getLogger(__name__).info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return metrics
