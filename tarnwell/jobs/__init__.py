"""Built-in jobs for a retail bank's data lake, implemented with the library's public operators.

Each job takes a SparkSession and the directory of the bank's Parquet datasets, and returns a
DataFrame. Jobs that write data also accept a ``lake``; it defaults to a fresh sandbox, so they are
safe to try anywhere. If a job's result can be expressed in SQL, a reference DuckDB query is stored
alongside its module.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs by name: public functions with positional parameters ``(spark, data_dir)``."""
    jobs = {}
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and inspect.getfullargspec(function).args == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def get_expected_sql(job: Callable) -> str | None:
    """Return the DuckDB query for a job's expected output, or ``None`` if there is none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
