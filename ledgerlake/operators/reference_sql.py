"""Access to the reference SQL texts kept beside the operators.

Each ``<name>.sql`` file in this package states, in DuckDB's dialect over
the raw input tables, what the job of the same name returns.  The test suite
runs them to check the Spark jobs; the library itself never executes them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
