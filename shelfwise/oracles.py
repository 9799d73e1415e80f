"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file sits beside the code of its query and holds the
query's own CTEs and final SELECT.  ``_inputs.sql`` (beside the flat
sources) defines the normalized, period-cut inputs every query starts
from, for the default run (as_of 2026-01-01 00:00:00, a 90-day period).
The SQL runs in DuckDB over the raw tables registered as views under their
file names; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_INPUTS = _ROOT / "sources" / "_inputs.sql"


def _compose(inputs: str, text: str) -> str:
    body = text.strip()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {inputs.strip()},\n{body[5:]}"
    return f"WITH {inputs.strip()}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Query name to complete DuckDB SQL, for every query ``.sql`` file in the package."""
    inputs = "\n".join(ln for ln in _INPUTS.read_text().splitlines() if not ln.lstrip().startswith("--"))
    return {
        p.stem: _compose(inputs, p.read_text())
        for p in sorted(_ROOT.rglob("*.sql"))
        if not p.name.startswith("_")
    }
