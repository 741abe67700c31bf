"""DuckDB reference queries that tests use to verify job output.

Each job's query is in ``sql/<job>.sql`` within its package. It reads the input tables by name and
may use the definitions in ``sql/shared.sql``. The jobs themselves never run this SQL.
"""

from importlib.resources import files

_PACKAGE = files("tallyhouse")


def with_shared_definitions(query: str) -> str:
    """Prepend the shared SQL definitions to a query."""
    shared_sql = (_PACKAGE / "sql" / "shared.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"


def load_statements() -> dict[str, str]:
    """Load the available reference queries with their shared definitions, keyed by job name."""
    return {
        sql_file.name.removesuffix(".sql"): with_shared_definitions(
            sql_file.read_text("utf-8")
        )
        for subpackage in _PACKAGE.iterdir()
        if (subpackage / "sql").is_dir()
        for sql_file in (subpackage / "sql").iterdir()
    }
