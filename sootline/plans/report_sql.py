"""Independent SQL statements of what some reports return, for checking them.

Each ``<report>.sql`` beside this module states one report in plain SQL over views
named after the tables (``readings``, ``landing_files``, ``feed_pages``), written for
DuckDB. The tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def report_sql() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file shipped with the plans."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
