"""Query plans over the source tables.

Some plans have a DuckDB statement beside them (``<name>.sql``) that states
the same result over the raw tables, registered as views under their table
names; the tests compare each plan with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The statement ``<name>.sql``, with the statements it uses prepended as CTEs.

    A statement names what it builds on in a ``-- uses: a, b`` line; those are
    resolved recursively and each appears once, before its users.
    """
    order: list[str] = []
    bodies: dict[str, str] = {}

    def visit(n: str) -> None:
        if n in bodies:
            return
        text = (_HERE / f"{n}.sql").read_text()
        bodies[n] = text
        for line in text.splitlines():
            if line.startswith("-- uses:"):
                for dep in line.split(":", 1)[1].split(","):
                    visit(dep.strip())
        order.append(n)

    visit(name)
    deps = [n for n in order if n != name]
    if not deps:
        return bodies[name]
    ctes = ",\n".join(f"{n} AS (\n{bodies[n]}\n)" for n in deps)
    lines = bodies[name].splitlines()
    comments = [line for line in lines if line.startswith("--")]
    body = "\n".join(line for line in lines if not line.startswith("--")).lstrip()
    for opening in ("WITH RECURSIVE ", "WITH "):
        if body.upper().startswith(opening):
            return "\n".join(comments) + f"\n{opening}{ctes},\n{body[len(opening):]}"
    return "\n".join(comments) + f"\nWITH {ctes}\n{body}"
