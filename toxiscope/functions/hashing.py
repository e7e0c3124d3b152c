"""Hashed term counts by MLlib's ``HashingTF``, unpacked into SQL columns."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 10_000


def with_bucket_counts(df: DataFrame, tokens_col: str, num_buckets: int = DEFAULT_BUCKETS,
                       out_col: str = "bucket_counts") -> DataFrame:
    """Add ``array<struct<bucket, n>>``: the tokens counted per hashed bucket, sorted by bucket.

    NULL tokens count as none.  SQL functions cannot read a vector's fields, but its JSON
    form shows them, so the counts leave the vector without passing through Python.
    """
    terms = df.withColumn("_terms", F.coalesce(F.col(tokens_col), F.array().cast("array<string>")))
    hashed = HashingTF(inputCol="_terms", outputCol="_vector", numFeatures=num_buckets).transform(terms)
    vector = F.from_json(F.to_json(F.struct("_vector")), "_vector struct<indices:array<int>,values:array<double>>")
    return (hashed.withColumn("_vector", vector["_vector"])
            .withColumn(out_col, F.arrays_zip(F.col("_vector.indices").alias("bucket"),
                                              F.col("_vector.values").cast("array<int>").alias("n")))
            .drop("_vector", "_terms"))
