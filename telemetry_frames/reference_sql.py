"""Reference SQL of queries whose result plain SQL can state exactly.

Each ``<name>.sql`` file beside an operator module computes, in DuckDB SQL
over the raw tables registered as views under their own names, what the job
of the same name returns. Tests run both and compare them row by row.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("telemetry_frames.operators", "telemetry_frames.sources", "telemetry_frames.functions",
             "telemetry_frames.plans")


def reference_sql() -> dict[str, str]:
    """All reference queries by name."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
