"""Reference SQL definitions of the results, used as documentation and to validate the Spark plans against DuckDB.

Each definition is stored in the `sql` directory of the package that computes it. It references source tables by name
and declares dependencies on other definitions in a `-- uses:` line. Dates are based on `clock.SNAPSHOT_CLOCK`.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from sellby.clock import SNAPSHOT_CLOCK, RunClock

_USES_DIRECTIVE = "-- uses:"
_PREVIOUS_RUN_PREFIX = "previous_run_"


def render_definition_sql(name: str, as_of: RunClock = SNAPSHOT_CLOCK) -> str:
    """Render definition `name` as a self-contained SQL statement, inlining its dependencies as CTEs.

    `$now` and `$today` are replaced with the run's epoch and date. A dependency declared as
    `previous_run_<name>` is rendered as of one day earlier.
    """
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = Template(path.read_text()).substitute(
        now=as_of.epoch, today=f"DATE '{as_of.day()}'"
    )
    dependencies = [
        token
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
        for token in line[len(_USES_DIRECTIVE) :].split()
    ]
    if not dependencies:
        return sql
    ctes = []
    for alias in dependencies:
        clock = as_of.shifted(-1) if alias.startswith(_PREVIOUS_RUN_PREFIX) else as_of
        ctes.append(
            f"{alias} AS (\n{render_definition_sql(alias.removeprefix(_PREVIOUS_RUN_PREFIX), clock)})"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})\n"
