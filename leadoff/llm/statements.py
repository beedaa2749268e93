"""Reference SQL queries for the exact corpus jobs, in DuckDB's dialect."""

from importlib.resources import files


def load_corpus_statement(name: str) -> str:
    """Load the SQL for the named job. The query refers to its input tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()
