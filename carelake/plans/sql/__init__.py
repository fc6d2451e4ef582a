"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file is one SELECT over the raw tables (registered as views under their
own names) or over other files of this folder. A first line ``-- uses: a, b`` names the
files it builds on; ``reference_sql`` assembles them into one statement with a WITH clause.
The tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> tuple[list[str], str]:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read().strip()
    uses: list[str] = []
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
        text = "\n".join(text.splitlines()[1:]).strip()
    return uses, text.rstrip(";")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql") and not f.startswith("_"))


def reference_sql(name: str) -> str:
    order: list[str] = []
    bodies: dict[str, str] = {}

    def visit(n: str) -> None:
        if n in bodies:
            return
        uses, body = _read(n)
        bodies[n] = body
        for u in uses:
            visit(u)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{bodies[n]}\n)" for n in order[:-1]]
    main = bodies[name]
    return ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main
