"""Reference SQL definitions of the jobs.

If a job's result can be expressed in SQL, a `<job>.sql` file next to its module holds the simplest equivalent
query in the DuckDB dialect. These files are documentation that the tests execute; Spark never runs them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_definition(job: Callable) -> str | None:
    """Return the reference SQL for a job with its default parameters, or None if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text() if path.exists() else None
