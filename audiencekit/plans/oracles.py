"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
over the input tables registered as views under their own names.  The
test-suite runs both and compares them; they document the semantics too.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("audiencekit.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return (resources.files("audiencekit.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
