"""Reference SQL for the jobs that produce exact results, in DuckDB's dialect.

The statements favor readability over scalability, and the tests compare each job with its
statement. Each is stored in the `sql` directory next to its job and queries the input tables by
name. An optional first line, `-- uses: a, b`, lists the shared fragments or other statements it
depends on.
"""

from importlib.resources import files

_SQL_DIRS = ("plans/sql", "streaming/sql")
_FRAGMENTS_DIR = "plans/sql/parts"
_USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> list[str]:
    entries = [
        entry
        for sql_dir in _SQL_DIRS
        for entry in (files(__package__) / sql_dir).iterdir()
    ]
    return sorted(
        entry.name.removesuffix(".sql") for entry in entries if entry.is_file()
    )


def load_statement(name: str) -> str:
    """Return the full SQL statement for the named job, with its dependencies as CTEs."""
    clauses: dict[str, str] = {}
    _collect_clauses(name, clauses)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in clauses.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_clauses(name: str, clauses: dict[str, str]) -> None:
    """Add the named SQL to `clauses` after recursively adding its dependencies."""
    paths = [
        files(__package__) / sql_dir / f"{name}.sql"
        for sql_dir in (*_SQL_DIRS, _FRAGMENTS_DIR)
    ]
    sql = next((path.read_text() for path in paths if path.is_file()), None)
    if sql is None:
        raise KeyError(f"no SQL statement for {name}")
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in (
            sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
        ):
            _collect_clauses(dependency.strip(), clauses)
    clauses.setdefault(name, sql)
