"""DuckDB reference queries, stored next to the jobs, that compute the same results independently."""

from pathlib import Path


def load_sql_statements() -> dict[str, str]:
    """Return the contents of each ``.sql`` file, keyed by the name of the corresponding job."""
    sql_paths = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}
