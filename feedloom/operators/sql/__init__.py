"""DuckDB SQL stating the result of the jobs whose result SQL can state.

Each ``<job>.sql`` file reads the raw tables as views of the same names and
returns the job's columns. They are independent checks of the Spark jobs: the
jobs go through Spark's own JSON, XML and array paths, while the SQL computes
the answer straight from the raw rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
