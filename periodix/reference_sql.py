"""Reference SQL for the jobs, used as independent checks of their results.

Each ``periodix/sql/<name>.sql`` states in plain SQL (run by an embedded
engine over the same tables, registered as views under their names) what the
job of the same name returns for its default parameters. Shared pieces live in
``periodix/sql/parts/<part>.sql`` and are pulled in by a ``-- include: <part>``
line; they are all common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _expand(text: str) -> str:
    parts = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            parts.append(line.split(":", 1)[1].strip())
        else:
            body.append(line)
    if not parts:
        return text
    ctes = ",\n".join((SQL_DIR / "parts" / f"{p}.sql").read_text().strip() for p in parts)
    rest = "\n".join(line for line in body if not line.startswith("--")).strip()
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    if rest.upper().startswith("SELECT"):
        return f"WITH {ctes}\n{rest}"
    return f"WITH {ctes},\n{rest}"


def query(name: str) -> str:
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def all_queries() -> dict[str, str]:
    return {p.stem: query(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
