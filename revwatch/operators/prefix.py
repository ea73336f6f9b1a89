"""Running aggregates (prefix scans) over a whole table, without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwatch.functions.measures import Measure


def with_running_total(
    df: DataFrame,
    output_col: str,
    measure: Measure,
    *,
    order: Column,
    block: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with `measure` aggregated over the preceding rows in each `by` group.

    The first row of a group gets null. Rows are sorted by `block`, then `order`, with ties in
    arbitrary order. Each block is scanned independently, seeded with an offset row holding the total
    of all preceding blocks. Only one total per block is sorted globally, so choose `block` to keep
    both the number and the size of blocks small.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    keyed_df = df.withColumns(
        {"_block": block, "_order": order, "_value": measure.value}
    )
    preceding_blocks = (
        Window.partitionBy(*by).orderBy("_block").rowsBetween(*preceding_frame)
    )
    block_offsets = (
        keyed_df.groupBy(*by, "_block")
        .agg(measure.combine("_value").alias("_value"))
        .withColumn("_value", measure.combine("_value").over(preceding_blocks))
        .withColumn("_carried", F.lit(True))
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(
        F.desc_nulls_last("_carried"), "_order"
    )
    return (
        keyed_df.unionByName(block_offsets, allowMissingColumns=True)
        .withColumn(
            output_col,
            measure.combine("_value").over(block_window.rowsBetween(*preceding_frame)),
        )
        .filter(F.col("_carried").isNull())
        .select(*df.columns, output_col)
    )
