"""Reference SQL of the jobs, for DuckDB over the same raw tables registered as views.

Each ``sql/<job>.sql`` file states what one job returns, in plain SQL that
an independent engine runs; the tests compare every job with it. Shared
building blocks (``sql/<name>.cte.sql``) are common table expressions; a
file lists the ones it uses on a ``-- needs:`` line and they are placed in
front of it, dependencies first.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _parse(path: Path) -> tuple[list[str], str]:
    needs: list[str] = []
    body = []
    for line in path.read_text().splitlines():
        if line.startswith("-- needs:"):
            needs += [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return needs, "\n".join(body).strip()


@lru_cache(maxsize=None)
def _block(name: str) -> tuple[tuple[str, ...], str]:
    needs, body = _parse(SQL_DIR / f"{name}.cte.sql")
    return tuple(needs), body


def _ordered(needs: list[str]) -> list[str]:
    out: list[str] = []

    def visit(name: str) -> None:
        if name in out:
            return
        for dep in _block(name)[0]:
            visit(dep)
        out.append(name)

    for n in needs:
        visit(n)
    return out


def reference_sql(job: str) -> str:
    """The complete reference SQL of one job."""
    needs, body = _parse(SQL_DIR / f"{job}.sql")
    blocks = [f"{name} AS (\n{_block(name)[1]}\n)" for name in _ordered(needs)]
    if not blocks:
        return body
    prefix = "WITH RECURSIVE " + ",\n".join(blocks)
    if body[:4].upper() == "WITH":
        return f"{prefix},\n{body[4:].lstrip()}"
    return f"{prefix}\n{body}"


def reference_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[: -len(".sql")] for p in SQL_DIR.glob("*.sql") if not p.name.endswith(".cte.sql"))


def reference_block_sql(name: str) -> str:
    """Reference SQL of one shared building block (such as ``spending``), as a full query."""
    blocks = [f"{n} AS (\n{_block(n)[1]}\n)" for n in _ordered([name])]
    return "WITH " + ",\n".join(blocks) + f"\nSELECT * FROM {name}"
