"""DuckDB statements stating what several jobs return, used to test them.

Each statement lives in its own ``.sql`` file beside the job's code and reads
the source tables as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over the source tables."""
    out = {}
    for pkg in ("tillroll.plans.sql",):
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
