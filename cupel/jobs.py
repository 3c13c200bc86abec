"""Registry of jobs that run on raw extracts. Each takes a SparkSession and the extract folder."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from cupel.gold import jobs as gold
from cupel.incremental import jobs as incremental
from cupel.learning import jobs as learning
from cupel.matching import jobs as matching
from cupel.plans import jobs as plans
from cupel.quality import jobs as quality
from cupel.reports import jobs as reports
from cupel.silver import jobs as silver
from cupel.silver import previews


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    silver, previews, quality, gold, reports, incremental, matching, learning, plans
)
