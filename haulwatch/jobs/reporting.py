"""Report job metrics to the application log and the output manifest."""

import json
import logging

from haulwatch.sources.versions import Version

logger = logging.getLogger("haulwatch")


def report(job: str, **metrics: object) -> None:
    """Log a run's metrics as one line of JSON."""
    logger.info("%s %s", job, json.dumps(metrics))


def publish(version: Version, job: str, **metrics: object) -> Version:
    """Commit a version with the run's metrics in its manifest, and log them."""
    version.commit(**metrics)
    report(job, output=version.path, **metrics)
    return version
