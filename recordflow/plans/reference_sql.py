"""Reference SQL for the jobs, written for DuckDB over views named after
the tables.  It states what a job returns in another engine's terms and is
used to test the Spark jobs; the jobs themselves never run it."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> its reference SQL text (one ``.sql`` file per job)."""
    folder = resources.files("recordflow.plans").joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
