"""DuckDB statements of what the named queries return, used to test the Spark jobs.

Each ``<query>.sql`` file states, over the raw tables registered as views under their
own names, the rows the query of that name returns. The statements are independent
formulations (plain joins, windows and aggregates on one machine) used only to check
the distributed jobs on small data.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The DuckDB statement of what query ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    """Every statement, by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
