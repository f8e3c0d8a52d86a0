"""Reference SQL of the jobs whose result plain SQL can state exactly.

Each ``<job>.sql`` file lies beside the module of its job and reads the
tables by name (``sale_records``, ``sale_csv_files``); it is written for
DuckDB and used by the tests to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text(encoding="utf-8")
    return out
