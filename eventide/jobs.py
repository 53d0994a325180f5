"""Discovery of the runnable jobs: every public ``name(spark, tables_dir)`` function."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

JOB_MODULES = [
    "eventide.plans.facts", "eventide.plans.loads", "eventide.plans.marts",
    "eventide.plans.documents", "eventide.plans.activity", "eventide.plans.quality",
    "eventide.plans.operations", "eventide.plans.sensors", "eventide.plans.classifier",
    "eventide.plans.export", "eventide.plans.commits", "eventide.plans.repositories", "eventide.plans.archive",
    "eventide.plans.repair", "eventide.plans.erasure", "eventide.streaming.events", "eventide.streaming.sensors",
]


def available_jobs() -> dict[str, Callable]:
    """Job name to function, for functions whose parameters start with ``spark, tables_dir``."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or function.__module__ != module_name:
                continue
            params = list(inspect.signature(function).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name] = function
    return dict(sorted(jobs.items()))
