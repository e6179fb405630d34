"""Z-scores of several measures across the rows of a small aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def zscores(df: DataFrame, id_col: str, measures: list[str],
            measure_col: str = "kpi", out: str = "z_score") -> DataFrame:
    """Long form (id, measure, z) with the population deviation.

    Per measure, over the rows where it is not null: z = (v - mean) / stddev_pop;
    null stays null and a constant measure gives 0. The window is partitioned by
    measure and runs over an aggregate with one row per id, not over fact rows.
    """
    long = df.select(id_col, *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        id_col, measures, measure_col, "value")
    per = Window.partitionBy(measure_col)
    mean = F.avg("value").over(per)
    sd = F.stddev_pop("value").over(per)
    z = (F.when(F.col("value").isNull(), F.lit(None).cast("double"))
         .when(sd == 0, F.lit(0.0))
         .otherwise((F.col("value") - mean) / sd))
    return long.select(id_col, measure_col, z.alias(out))
