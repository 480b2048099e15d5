"""DuckDB reference SQL for the named jobs, used to test them.

Each ``NAME.sql`` computes what the job ``NAME`` returns, over the input
tables registered as views under their own names. Shared steps live in
``cte_*.sql`` fragments; a query lists the fragments it needs on a first line
``-- uses: a, b`` and ``reference_sql`` prepends them as CTEs, in order. The
raw inputs are read through the ``prices_source`` and ``coins_source``
fragments; a fragment marked ``-- provides: prices_source`` stands in for them,
so the same chain can run over a log with extra batches.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).resolve().parent

# Pass-through source fragments, inlined as the table they read when no other
# fragment provides them (an extra CTE layer here trips DuckDB's filter
# pushdown into letting NaN prices past the validity filter).
PLAIN_SOURCES = {"prices_source": "raw_prices", "coins_source": "raw_coins"}


def _fragment(name: str) -> str:
    return (HERE / f"cte_{name}.sql").read_text().strip()


def _dependencies(name: str, seen: list[str]) -> list[str]:
    text = (HERE / f"cte_{name}.sql").read_text()
    for dep in _uses(text):
        if dep not in seen and not any(dep in _provides(s) for s in seen):
            _dependencies(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def _provides(name: str) -> list[str]:
    """CTE names a fragment defines in place of the fragments of the same names."""
    for line in (HERE / f"cte_{name}.sql").read_text().splitlines():
        if line.startswith("-- provides:"):
            return [u.strip() for u in line[len("-- provides:"):].split(",") if u.strip()]
    return []


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _strip_uses(text: str) -> str:
    lines = [ln for ln in text.strip().splitlines() if not ln.startswith(("-- uses:", "-- provides:"))]
    return "\n".join(lines).strip()


def reference_sql(name: str) -> str:
    """The complete SQL text of query ``name``."""
    text = (HERE / f"{name}.sql").read_text()
    order: list[str] = []
    for dep in _uses(text):
        _dependencies(dep, order)
    body = _strip_uses(text)
    inlined = [d for d in order if d in PLAIN_SOURCES]
    order = [d for d in order if d not in PLAIN_SOURCES]
    if not order:
        out = body
    else:
        ctes = ",\n".join(_strip_uses(_fragment(d)) for d in order)
        out = f"WITH {ctes},\n{body[4:].lstrip()}" if body[:4].upper() == "WITH" else f"WITH {ctes}\n{body}"
    for name in inlined:
        out = re.sub(rf"\b{name}\b", PLAIN_SOURCES[name], out)
    return out


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("cte_"))
