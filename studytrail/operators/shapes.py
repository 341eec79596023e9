"""Row and column counts of a job's stages."""

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class StageShape(NamedTuple):
    """Row and column counts of a stage, reported after a job runs."""

    stage: str
    n_rows: int
    n_cols: int


def observe_shape(
    df: DataFrame, stage: str
) -> tuple[DataFrame, Callable[[], StageShape]]:
    """Return ``df`` with a row count observation, and a callable to get its shape after a write."""
    observation = Observation()
    observed = df.observe(observation, F.count("*").alias("n_rows"))
    return observed, lambda: StageShape(
        stage, observation.get["n_rows"], len(df.columns)
    )


def compute_stage_shapes(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per stage, with the fields of ``StageShape``."""
    shapes = (
        df.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_cols"),
        )
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, shapes)
