"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes one job's result over views named after the landed
tables (``claims``, ``members``, ``providers``, ...).  A first line
``-- with: a, b`` makes the named files available as common table
expressions.  The test suite runs these statements in DuckDB and compares
them with the Spark jobs.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def _read(name: str) -> tuple[list[str], str]:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    first, _, rest = text.partition("\n")
    if first.startswith("-- with:"):
        deps = [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
        return deps, rest
    return [], text


def reference_sql(name: str) -> str:
    """The statement for ``name`` with its dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        deps, _ = _read(n)
        for d in deps:
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n)[1].strip().rstrip(';')}\n)" for n in order[:-1]]
    body = _read(name)[1].strip().rstrip(";")
    if not ctes:
        return body
    if body[:5].upper() == "WITH ":
        return f"WITH {', '.join(ctes)},\n{body[5:]}"
    return f"WITH {', '.join(ctes)}\n{body}"
