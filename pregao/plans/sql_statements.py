"""DuckDB SQL that states what queries return, used to test the Spark jobs.

Each query's SQL lives in sql/<query>.sql. A file may start with the line
`-- base: <name>[, <name>]`; the named files in sql/ hold shared common
table expressions (the silver clean, the star) and are placed in front of
the query's text, which then continues the WITH list with `, name AS (...)`
or goes straight to its SELECT.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(name: str) -> tuple[list[str], str]:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    bases: list[str] = []
    while lines and lines[0].startswith("--"):
        if lines[0].startswith("-- base:"):
            bases = [b.strip() for b in lines[0][len("-- base:"):].split(",")]
        lines = lines[1:]
    return bases, "\n".join(lines).strip()


def query(name: str) -> str:
    bases, body = _body(name)
    if not bases:
        return body
    ctes = []
    for b in bases:
        _, text = _body(b)
        ctes.append(text.removeprefix("WITH ").strip())
    prefix = "WITH " + ",\n".join(ctes)
    return f"{prefix}\n{body}"


def all_queries() -> dict[str, str]:
    return {p.stem: query(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
