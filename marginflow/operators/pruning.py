"""Pruning of tables with no period column to the documents in a run, before any shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.operators.joins import broadcast_if_small
from marginflow.sources.scratch import stage

# Document numbers are tracked individually or, at high cardinality, in buckets of 2^8, 2^16 or 2^32.
_BUCKET_BITS = (0, 8, 16, 32)


@dataclass(frozen=True)
class DocumentScope:
    """A filter on a run's document numbers, with possible false positives but no false negatives."""

    least: int | None
    greatest: int | None
    bits: int
    buckets: DataFrame

    @classmethod
    def of(
        cls, documents_df: DataFrame, column: str, max_buckets: int = 500_000
    ) -> "DocumentScope":
        """Build a scope from the document numbers in `column`."""
        bucket_exprs = {bits: F.shiftright(column, bits) for bits in _BUCKET_BITS}
        count_exprs = (
            F.approx_count_distinct(expr, 0.1) for expr in bucket_exprs.values()
        )
        min_value, max_value, *bucket_counts = documents_df.agg(
            F.min(column), F.max(column), *count_exprs
        ).first()
        candidate_bits = (
            bits
            for bits, count in zip(bucket_exprs, bucket_counts)
            if count <= max_buckets
        )
        bits = next(candidate_bits, _BUCKET_BITS[-1])
        buckets_df = documents_df.select(bucket_exprs[bits].alias("_bucket")).distinct()
        return cls(min_value, max_value, bits, stage(buckets_df, "documents"))

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Filter to the rows that may belong to the run.

        The range predicate skips files and row groups. If the buckets are small enough to broadcast,
        a semi join prunes further at scan time, even when an outlier has widened the range.
        """
        in_range_df = df.filter(
            F.col(column).between(F.lit(self.least), F.lit(self.greatest))
        )
        buckets_df = broadcast_if_small(self.buckets)
        if buckets_df is self.buckets:
            return in_range_df
        matches_bucket = F.shiftright(column, self.bits) == F.col("_bucket")
        return in_range_df.join(buckets_df, matches_bucket, "left_semi")
