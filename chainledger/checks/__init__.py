"""Independent SQL statements of what the jobs return, for checking the Spark plans.

Each `<job>.sql` file sits beside the code of its job (in `chainledger/operators/`,
`chainledger/plans/` or `chainledger/streaming/`). It is a plain DuckDB query over the raw
tables, registered as views under their table names, written in the most direct form (range
joins, grids, repeated scans) so that it checks the optimised Spark plans rather than
repeating them.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("chainledger.operators", "chainledger.plans", "chainledger.streaming")


def _files() -> dict[str, object]:
    found = {}
    for package in PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                found[p.name[:-4]] = p
    return found


def names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    return {n: p.read_text(encoding="utf-8") for n, p in sorted(_files().items())}
