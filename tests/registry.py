"""Plan functions that have a reference SQL file beside them, found by name."""

from __future__ import annotations

from pathlib import Path

from eventrail.plans import buffers, delivery, emissions, endtoend, jobs, ledger, loads, routing
from eventrail.plans import settings, sources

PLAN_MODULES = [buffers, delivery, emissions, endtoend, jobs, ledger, loads, routing, settings, sources,
                ]
SQL_FOLDER = Path(buffers.__file__).resolve().parent


def reference_queries() -> dict[str, tuple[object, str]]:
    """name -> (plan function, reference SQL text)."""
    out = {}
    for sql in sorted(SQL_FOLDER.glob("*.sql")):
        for mod in PLAN_MODULES:
            fn = getattr(mod, sql.stem, None)
            if callable(fn):
                out[sql.stem] = (fn, sql.read_text())
                break
    return out
