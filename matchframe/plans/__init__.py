"""The named jobs. Each public job is a function of ``(spark, source, **params)``
returning a DataFrame, where ``source`` is a folder of tables or a Catalog."""

from __future__ import annotations

from pathlib import Path

_SQL_DIRS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")

#: The steps of the load that several statements start from, written once.
_LOAD_STEPS = Path(__file__).parent / "shared" / "load_steps.sql"


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns, used as an
    independent check of the DataFrame plan (tables are named as stored)."""
    for folder in _SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text().replace("{load_steps}\n", _LOAD_STEPS.read_text())
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _SQL_DIRS for p in folder.glob("*.sql"))
