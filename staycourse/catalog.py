"""Job discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staycourse.plans import (
    audit,
    evaluation,
    explanation,
    fairness,
    feature_study,
    full_study,
    ingestion,
    preparation,
    profiling,
    reconciliation,
    release,
    representations,
    scoring,
    training,
    tuning,
    validation,
)
from staycourse.streaming import deliveries, record_feed, score_log

_JOB_MODULES = (
    ingestion,
    profiling,
    preparation,
    feature_study,
    representations,
    training,
    scoring,
    tuning,
    evaluation,
    release,
    explanation,
    fairness,
    audit,
    validation,
    reconciliation,
    full_study,
    deliveries,
    record_feed,
    score_log,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions whose first parameters are ``(spark, data_dir)``, by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
