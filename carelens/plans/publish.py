"""Write-audit-publish: stage a batch, audit the staged copy, publish only on pass.

1. Stage: the batch is written to a fresh folder
   ``{root}/staging/{source}_{yyyyMMdd_HHmmss}_{runid}``.
2. Audit: the contract's rules run on the *staged files*, read back, not on
   the lazy in-memory batch (which could change between two actions). Every
   failed rule is reported; only rule counts reach the driver.
3. Publish: on pass, the staged rows become a new version of the published
   table and the version log names it latest. On failure nothing is
   published, latest keeps pointing at the previous version, and the staged
   copy stays for inspection.

A rerun after a crash at any step simply starts again with a new run id; a
half-written version is never logged, so latest always names the newest
complete, passing version.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from carelens.plans.quality import audit, gate_frame, rule_counts
from carelens.sources.versioned import log_version, new_run_id, write_version


@dataclass
class GateResult:
    source: str
    passed: bool
    counts: list[tuple[str, int]]
    staged_path: str
    published_path: str | None = None
    run_id: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def failed_rules(self) -> int:
        return sum(1 for _, n in self.counts if n > 0)

    def frame(self, spark) -> DataFrame:
        """(rule, failed_rows, passed) rows, passed true on every row exactly when all counts are 0."""
        return gate_frame(spark, self.counts)


def stage(df: DataFrame, root: str, source: str, run_id: str) -> str:
    """Write the batch to a fresh staging folder named by source, time and run id."""
    path = f"{root}/staging/{source}_{run_id}"
    df.write.mode("errorifexists").parquet(path)
    log_version(df.sparkSession, root, f"staging/{source}", run_id, path, "parquet", "staged")
    return path


def write_audit_publish(
    df: DataFrame,
    rules: list,
    source: str,
    root: str,
    partition_by=None,
    complete: bool = True,
    run_id: str | None = None,
) -> GateResult:
    """Stage ``df``, audit the staged copy with ``rules`` and publish it as ``source`` on pass.

    A batch that isn't ``complete`` is staged and audited, but never passes.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    staged_path = stage(df, root, source, run_id)
    staged = spark.read.schema(df.schema).parquet(staged_path)
    counts = rule_counts(audit(staged, rules))
    result = GateResult(source, complete and all(n == 0 for _, n in counts), counts, staged_path, run_id=run_id)
    if result.passed:
        result.published_path = write_version(staged, root, f"published/{source}", partition_by=partition_by, run_id=run_id)
    return result
