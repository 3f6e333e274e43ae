"""Intermediate results that outlive the executors that computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the session's checkpoint folder.

    The folder (``spark.checkpoint.dir``) has to be shared by all executors, so
    that a lost one costs no recomputation of what stands before this point.
    Only a local session may leave it unset; it then uses its warehouse folder.
    """
    session = rows.sparkSession
    context = session.sparkContext
    if not context.getCheckpointDir():
        folder = session.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or session.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")
    return rows.checkpoint()
