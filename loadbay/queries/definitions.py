"""Reference DuckDB SQL that defines each query's result independently of the Spark code."""

from importlib.resources import files

_SQL_DIR = files("loadbay.queries") / "sql"
_SHARED_VIEWS_FILE = "_shared_views.sql"


def with_shared_views(statement: str) -> str:
    """Prepend the shared views of converted, current and routed rows to a SQL statement."""
    shared_views = (_SQL_DIR / _SHARED_VIEWS_FILE).read_text(encoding="utf-8")
    return f"{shared_views}\nSELECT * FROM (\n{statement}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Return the complete SQL statement for each query that has one, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_shared_views(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(_SQL_DIR.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _SHARED_VIEWS_FILE
    }
