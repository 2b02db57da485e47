"""DataFrame-to-DataFrame operators: scoping, classification, closing, audit,
reconciliation, migration, guarded update and data preparation."""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Reference SQL (DuckDB dialect, tables as views under their names) stating what a
    job returns, used to test the Spark plans; None when the job has none."""
    f = resources.files("closeflow.operators").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_names() -> list[str]:
    folder = resources.files("closeflow.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
