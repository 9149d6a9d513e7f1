"""Tests for summing over the Arrow batches of a DataFrame."""

from shelfspan.models.partition_sums import pack_batches, sum_over_batches


def test_packing_preserves_batch_sums_with_one_row_per_batch(spark):
    df = spark.range(25_000, numPartitions=2).selectExpr("array(id, 1) AS values")

    def compute_sums(input_df):
        def summarize_batch(batch):
            return batch["values"].flatten().to_numpy().sum(), len(batch) ** 2

        return sum_over_batches(input_df, summarize_batch, [0, 0])

    assert compute_sums(pack_batches(df)) == compute_sums(df)
    assert pack_batches(df).count() == 4
