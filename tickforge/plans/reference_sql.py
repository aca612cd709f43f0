"""DuckDB statements that state what the queries return, used as independent checks.

Each statement reads the input tables as views named after them.  The statements live beside
the jobs they check, as top-level constants of the job modules.
"""

from __future__ import annotations


def load_all() -> dict[str, str]:
    from tickforge.plans import bars, dashboard, store, trends
    found: dict[str, str] = {}
    for module in (bars, dashboard, store, trends):
        found.update(getattr(module, "REFERENCE_SQL", {}))
    return found
