"""Per-batch processing under skew, where nearly every batch is small and a few may be huge."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewood.limits import group_rows, get_task_count
from hirewood.operators.joins import fits_broadcast, lookup_join


@dataclass(frozen=True)
class BatchList:
    """The batches to process, with one row in `batches` per `key`.

    `row_counts` is materialized and holds the `row_count` of every key that has rows, whether or
    not that key is in `batches`.
    """

    key: str
    batches: DataFrame
    row_counts: DataFrame

    def with_row_counts(self) -> DataFrame:
        return self.batches.join(self.row_counts, self.key, "left").fillna(
            0, ["row_count"]
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Join the rows of `df` to their batches and split them into two DataFrames by batch size.

        The first holds the batches that fit in one task, partitioned by key. The second holds the
        oversized ones, still distributed across the cluster, or is `None` if no key is oversized.
        """
        spark = df.sparkSession
        join_keys = [self.key]
        oversized_df = None
        oversized_keys = self.row_counts.filter(
            F.col("row_count") > group_rows(spark)
        ).select(self.key)
        if not oversized_keys.isEmpty():
            oversized_df = lookup_join(
                df, self.batches.join(oversized_keys, join_keys), join_keys
            )
            df = lookup_join(
                df,
                oversized_keys,
                join_keys,
                "left_anti",
                fits_broadcast(oversized_keys),
            )
        return (
            df.repartition(get_task_count(spark), self.key).join(
                self.batches, join_keys
            ),
            oversized_df,
        )
