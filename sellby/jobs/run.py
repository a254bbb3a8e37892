"""Run context shared by all jobs: input tables, output directory, as-of time and policy."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from sellby.clock import RunClock
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.sources.tables import Inputs, Tables
from sellby.workspace import run_in_parallel, materialize, new_scratch_dir


@dataclass(frozen=True)
class Run:
    tables: Tables
    out_dir: str
    as_of: RunClock
    policy: Policy = DEFAULT_POLICY

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data: Inputs,
        out_dir: str | None,
        as_of: RunClock,
        policy: Policy,
    ) -> Run:
        """Create a run that writes to `out_dir`, defaulting to a new shared scratch directory."""
        return cls(
            Tables.of(spark, data),
            out_dir or new_scratch_dir(spark, "run"),
            as_of,
            policy,
        )

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def shifted(self, days: int) -> Run:
        """Return a copy of this run with `as_of` shifted forward by `days`."""
        return replace(self, as_of=self.as_of.shifted(days))


def backfill(
    run: Run,
    day_offsets: Sequence[int],
    compute: Callable[[Run], DataFrame],
    publish: Callable[[Run, DataFrame], DataFrame],
) -> DataFrame:
    """Compute several run dates in parallel, publish them in the given order, and return the final table."""
    runs = {offset: run.shifted(offset) for offset in day_offsets}
    dfs = run_in_parallel(
        run.spark,
        *(
            lambda day_run=day_run: materialize(compute(day_run))
            for day_run in runs.values()
        ),
    )
    results = dict(zip(runs, dfs))
    return [publish(runs[offset], results[offset]) for offset in day_offsets][-1]
