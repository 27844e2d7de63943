"""Independent DuckDB SQL implementations of the queries, used to validate the Spark results."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SHARED_CTES_NAME = "shared_terms"


def list_statement_names() -> list[str]:
    """List the names of the queries that have a SQL statement."""
    return sorted(
        path.stem for path in _SQL_DIR.glob("*.sql") if path.stem != _SHARED_CTES_NAME
    )


def load_statement(name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Load a query's full SQL statement, which expects views named after the input tables."""
    return with_shared_ctes((sql_dir / f"{name}.sql").read_text())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `silver` and `panel`, to a query."""
    return f"{(_SQL_DIR / f'{_SHARED_CTES_NAME}.sql').read_text()}SELECT * FROM (\n{query})"
