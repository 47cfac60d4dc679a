"""Reference queries, in DuckDB SQL, that specify each job's expected output.

Each package stores its specs in its ``sql`` directory, named after the job. They favor readability and
use joins and unbounded windows that the Spark jobs avoid. The tests validate the jobs against them.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

_PACKAGES = ("plans", "quality", "reports", "incremental")

# Files prefixed with an underscore define the CTEs shared by all specs.
_SHARED_CTE_FILES = ("_clean_tables", "_landing_records", "_gold_tables")


def _find_sql_files() -> dict[str, Traversable]:
    sql_dirs = (files("duebook") / package / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def list_spec_names() -> list[str]:
    """Return the names of the jobs that have a SQL spec."""
    return sorted(name for name in _find_sql_files() if name not in _SHARED_CTE_FILES)


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` so that it can run against the raw tables."""
    sql_files = _find_sql_files()
    shared_ctes = ",\n".join(
        sql_files[name].read_text(encoding="utf-8").strip()
        for name in _SHARED_CTE_FILES
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{query.strip()}\n)"


def load_spec_sql(job_name: str) -> str:
    """Load a job's SQL spec, including the shared CTEs."""
    return with_shared_ctes(_find_sql_files()[job_name].read_text(encoding="utf-8"))
