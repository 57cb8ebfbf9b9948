"""Reference SQL for validating job output on DuckDB.

``sql/<job>.sql`` is a query over the ERP tables. A first line such as ``-- with: lines, buyers``
lists the CTEs in ``sql/shared`` that it depends on.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_DIRECTIVE = "-- with:"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_job_sql(job_name: str) -> str:
    """Build a self-contained query that reproduces the output of ``job_name``."""
    ctes: dict[str, str] = {}

    def load_sql(path: str) -> str:
        sql = (_SQL_DIR / f"{path}.sql").read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_INCLUDE_DIRECTIVE):
            for name in map(
                str.strip, first_line.removeprefix(_INCLUDE_DIRECTIVE).split(",")
            ):
                if name not in ctes:
                    ctes[name] = load_sql(f"shared/{name}")
        return sql

    ctes["result"] = load_sql(job_name)
    cte_clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM result"
