"""Repeat documents so that their sources reach target weights, in random order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from toxiscope.session import shared_dir

#: A table of at most so many sources is broadcast; a larger one is joined by shuffle.
BROADCAST_SOURCES = 100_000
#: exp(-mean) must not vanish: larger means are drawn as sums of smaller ones.
LARGEST_MEAN = 256.0
TEMPERATURE = 0.7


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0,
                     temperature: float = TEMPERATURE) -> DataFrame:
    """Mean number of copies per document of each source: (source_key, rate).

    ``weights`` are the wanted shares of documents by source, in any unit (unlisted sources
    get none); without them a source weighs its number of documents to the power of
    ``temperature``.  The output has ``size`` times as many documents as the input.
    """
    counts = docs.groupBy(F.coalesce("source", F.lit("")).alias("source_key")).agg(F.count("*").alias("n"))
    weight = F.pow("n", F.lit(temperature))
    if weights is not None:
        listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map()
        weight = F.coalesce(F.try_element_at(listed, "source_key").cast("double"), F.lit(0.0))
    counts = counts.withColumn("weight", weight).checkpoint()
    total = counts.agg(F.sum("n"), F.sum("weight")).first()
    if not total[1]:
        return counts.select("source_key", F.lit(0.0).alias("rate"))
    return counts.select("source_key", (F.col("weight") / total[1] * (size * total[0]) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 0,
                temperature: float = TEMPERATURE) -> DataFrame:
    """Repeat or leave out documents (doc_id, text, source, ...) to mix sources by weight, and shuffle them.

    Each document's number of copies follows a Poisson distribution whose mean is its source's
    repetition rate, inverted at a hash of seed, doc_id and text: any run, however partitioned,
    gives the same rows.  The copies are dealt out by hash and ordered by hash within each
    partition, so files hold all sources in random order.

    Returns all input columns and ``copy``, numbered from 1 (a column of that name is
    replaced).  A null source is a source of its own with empty name.  Repeated rows get equal
    numbers of copies.
    """
    shared_dir(docs.sparkSession)
    rates = repetition_rates(docs, weights, size, temperature)
    draws = F.greatest(F.lit(1.0), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    mean = F.col("rate") / F.col("draws")
    # Chances of at most k copies, up to where nothing is left in double precision.
    last = (mean + 12 * F.sqrt(mean) + 24).cast("int")
    chance = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def more(done, k):
        p = done["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(done["sums"], F.array(F.element_at(done["sums"], -1) + p)).alias("sums"))

    rates = rates.withColumn("draws", draws).select(
        "source_key", "draws", F.aggregate(F.sequence(F.lit(1), last), chance, more)["sums"].alias("sums")).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, draw: n + F.size(F.filter(
        "sums", lambda below: below <= _uniform(F.lit(seed), draw, F.col("row_key")))))
    columns = [F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != "copy"]
    mixed = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"),
                         F.coalesce("source", F.lit("")).alias("source_key"))
             .join(rates, "source_key").withColumn("copies", copies).where("copies > 0")
             .select("doc", "row_key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    place = F.xxhash64(F.lit(seed), F.lit("place"), F.col("row_key"), F.col("copy"))
    return (mixed.withColumn("place", place).repartition("place").sortWithinPartitions("place")
            .select(*columns, "copy"))
