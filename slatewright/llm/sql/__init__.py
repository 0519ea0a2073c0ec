"""DuckDB reference implementations of the corpus queries, used by the tests to verify the Spark results."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Return the SQL statement in ``<name>.sql``, which references its input tables by name."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
