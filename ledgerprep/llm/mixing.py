"""Mix sources to target weights by repeating or thinning whole documents.

Each document is taken a Poisson-distributed number of times whose mean is its source's
target size over its present size. The draw comes from a hash of the document, so it is the
same in every run and on every machine. Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... for ``rate``, far enough into the tail.

    Terms are added up as logarithms, so rates in the thousands do not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))
    summed = F.aggregate(
        F.sequence(F.lit(1), last),
        start,
        lambda state, k: F.struct(
            (state.log_p + F.log(rate / k)).alias("log_p"),
            F.array_append(state.steps, F.element_at(state.steps, -1) + F.exp(state.log_p + F.log(rate / k))).alias("steps"),
        ),
        lambda state: state.steps,
    )
    return F.when(rate > 0, summed).otherwise(F.array(F.lit(2.0)))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float],
    source: str = "source",
    text: str = "text",
    epochs: float = 1.0,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with each row repeated 0, 1 or more times, in a globally shuffled order.

    The named sources together keep ``epochs`` times their present bytes of text, divided in
    proportion to ``weights``. Documents of other sources, null included, are passed through
    once. A source whose texts are all empty has no size to scale and is passed through too.
    Repeated rows are drawn alike, as are rows that differ only in columns that cannot be
    hashed (maps and variants). Columns are those of ``docs``.

    Only the table of rates is broadcast: it has one row for each entry of ``weights``.
    """
    if any(w < 0 for w in weights.values()):
        raise ValueError("weights must not be negative")
    if not weights:
        return docs
    named = F.create_map(*[F.lit(x) for i, name in enumerate(weights) for x in (name, i)])
    shares = F.create_map(*[F.lit(x) for i, w in enumerate(weights.values()) for x in (i, float(w))])
    rows = docs.select(F.struct("*").alias("row")).withColumn("part", named[F.col(f"row.`{source}`")])
    sizes = rows.where("part is not null").groupBy("part").agg(F.sum(F.octet_length(f"row.`{text}`")).alias("size"))
    sizes = sizes.where("size > 0").withColumn("weight", shares[F.col("part")])
    # One row per weight at most, so the totals may be taken in one task.
    everything = Window.partitionBy(F.lit(0))
    rate = epochs * F.col("weight") / F.sum("weight").over(everything) * F.sum("size").over(everything) / F.col("size")
    rates = sizes.withColumn("rate", rate).select("part", _poisson_steps(F.col("rate")).alias("steps"))
    hashed = [f"row.`{name}`" for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    identity = F.xxhash64(F.lit(seed), *hashed)
    drawn = rows.withColumn("identity", identity).join(F.broadcast(rates), "part", "left")
    # 53 random bits as a number in [0, 1); the copies are the steps that it passes.
    uniform = F.shiftrightunsigned("identity", 11) * F.lit(2.0**-53)
    copies = F.when(F.col("steps").isNull(), 1).otherwise(F.size(F.filter("steps", lambda p: p <= uniform)))
    repeated = drawn.withColumn("copies", copies).where("copies > 0")
    placed = repeated.select("row", "identity", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = placed.select("row", F.xxhash64(F.lit(seed + 1), "identity", "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")
