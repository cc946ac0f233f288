"""Journal totals kept current while files arrive, some of them again.

A file delivered again replaces its earlier delivery, so the totals must give back the lines
it replaces before they take in the new ones. Each micro-batch stores what its extracts add
to each journal and derives from that the changes that every delivery makes. Only the sums
of the extracts that arrived or were replaced are read for it, never the journal lines of
other files.

Changes are plain additions. If a delivery, its lines or an older delivery of the same file
come late, the batch adds the difference to the deliveries concerned, so the result does not
depend on the order of arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerprep.functions.amounts import MONEY_TYPE
from ledgerprep.operators.audit import line_money
from ledgerprep.streaming.jobs import SNAPSHOT_EVERY, start_job
from ledgerprep.streaming.sinks import BATCH, ChangeLog, current_rows, log_exists, read_log

_SUMS = ["n_lines", "sum_money", "bad_lines"]


def _logs(out_dir: str) -> dict[str, str]:
    names = ("sums", "arrivals", "deliveries", "changes", "totals")
    return {name: os.path.join(out_dir, name) for name in names}


def _replacements(deliveries: DataFrame) -> DataFrame:
    """Which extract's lines each delivery brings (sign 1) and takes back (sign -1)."""
    in_order = Window.partitionBy("file_name").orderBy("received_at", "extract_id")
    sources = F.array(
        F.struct(F.col("extract_id").alias("source"), F.lit(1).alias("sign")),
        F.struct(F.col("previous").alias("source"), F.lit(-1).alias("sign")),
    )
    ordered = deliveries.select("extract_id", F.lag("extract_id").over(in_order).alias("previous"))
    return ordered.select("extract_id", F.inline(sources)).where("source is not null")


def _effects(links: DataFrame, sums: DataFrame, weight: Column) -> DataFrame:
    """What the linked extracts' sums change in each delivery's journals."""
    of_source = sums.withColumnRenamed("extract_id", "source")
    signed = [(F.col(c) * F.col("sign") * weight).alias(c) for c in _SUMS]
    lines = F.col("n_lines") * weight
    return links.join(of_source, "source").select(
        "extract_id",
        "je_number",
        *signed,
        F.when(F.col("sign") == 1, lines).otherwise(0).alias("brought"),
        F.when(F.col("sign") == -1, lines).otherwise(0).alias("taken_back"),
    )


def _changes(spark: SparkSession, logs: dict[str, str], batch_id: int) -> DataFrame:
    deliveries = read_log(spark, logs["deliveries"]).where(F.col(BATCH) <= batch_id)
    arrived = read_log(spark, logs["arrivals"]).where(F.col(BATCH) <= batch_id)
    is_new = F.col(BATCH) == batch_id
    with_lines = deliveries.join(arrived.where(is_new).select("extract_id"), "extract_id", "left_semi")
    files = deliveries.where(is_new).select("file_name").unionByName(with_lines.select("file_name")).distinct()
    touched = deliveries.join(files, "file_name", "left_semi")

    links = _replacements(touched)
    new_sums = read_log(spark, logs["sums"]).where(is_new).drop(BATCH)
    effects = _effects(links, new_sums, F.lit(1))

    # Links that this batch made or broke concern sums stored earlier.
    before = _replacements(touched.where(~is_new))
    altered = (
        links.withColumn("weight", F.lit(1))
        .unionByName(before.withColumn("weight", F.lit(-1)))
        .groupBy("extract_id", "source", "sign")
        .agg(F.sum("weight").alias("weight"))
        .where("weight <> 0")
    )
    needed = altered.select(F.col("source").alias("extract_id"))
    stored_in = arrived.where(~is_new).join(needed, "extract_id", "left_semi")
    batches = [r[0] for r in stored_in.select(BATCH).distinct().collect()]
    if not batches:
        return effects
    stored = read_log(spark, logs["sums"]).where(F.col(BATCH).isin(batches)).drop(BATCH)
    return effects.unionByName(_effects(altered, stored, F.col("weight")))


def start_totals_by_delivery(
    lines: DataFrame, deliveries: DataFrame, out_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep journal totals and each delivery's effect on them from two streams.

    ``lines`` are journal lines and ``deliveries`` the extracts that bring them (extract_id,
    file_name, received_at). Lines count once their delivery is known. Every table is written
    by micro-batch, and a batch that runs again replaces what it wrote.
    """
    logs = _logs(out_dir)
    both = lines.select("extract_id", "je_number", line_money(lines).alias("money"), F.lit(True).alias("is_line")).unionByName(
        deliveries.select("extract_id", "file_name", "received_at", F.lit(False).alias("is_line")), allowMissingColumns=True
    )

    def new_totals(changes: DataFrame, batch_id: int) -> DataFrame:
        changed = changes.groupBy("je_number").agg(*[F.sum(c).alias(c) for c in _SUMS])
        if batch_id == 0 or not log_exists(changes.sparkSession, logs["totals"]):
            return changed
        known = current_rows(changes.sparkSession, logs["totals"], ["je_number"], upto=batch_id - 1)
        same = known["je_number"].eqNullSafe(changed["je_number"])
        added = [(changed[c] + F.coalesce(known[c], F.lit(0))).cast(known.schema[c].dataType).alias(c) for c in _SUMS]
        return changed.join(known, same, "left").select(changed["je_number"], *added)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sums = batch.where("is_line").groupBy("extract_id", "je_number")
        money = F.col("money")
        sums = sums.agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.sum(money), F.lit(0)).cast("decimal(38,2)").alias("sum_money"),
            F.count_if(money.isNull()).alias("bad_lines"),
        )
        ChangeLog(logs["sums"])(sums, batch_id)
        written = read_log(spark, logs["sums"]).where(F.col(BATCH) == batch_id)
        ChangeLog(logs["arrivals"])(written.select("extract_id").distinct(), batch_id)
        ChangeLog(logs["deliveries"])(batch.where("not is_line").select("extract_id", "file_name", "received_at"), batch_id)
        changes = _changes(spark, logs, batch_id).groupBy("extract_id", "je_number")
        changes = changes.agg(*[F.sum(c).cast("decimal(38,2)" if c == "sum_money" else "long").alias(c) for c in [*_SUMS, "brought", "taken_back"]])
        ChangeLog(logs["changes"])(changes, batch_id)
        made = read_log(spark, logs["changes"]).where(F.col(BATCH) == batch_id)
        ChangeLog(logs["totals"], new_totals, keys=["je_number"], snapshot_every=SNAPSHOT_EVERY)(made, batch_id)

    return start_job(both.writeStream.foreachBatch(apply), out_dir, available_now)


def _total(n_lines: Column, total: Column, bad_lines: Column) -> Column:
    exact = F.when(bad_lines == 0, total.try_cast(MONEY_TYPE))
    return F.when(n_lines == 0, F.lit(0).cast(MONEY_TYPE)).otherwise(exact)


def current_totals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals over the lines that stand now: ``je_number, n_lines, total_amount``."""
    current = current_rows(spark, _logs(out_dir)["totals"], ["je_number"]).where("n_lines > 0")
    return current.select("je_number", "n_lines", _total(*[F.col(c) for c in _SUMS]).alias("total_amount"))


def totals_by_delivery_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each journal after every delivery that brought or took back one of its lines:
    ``extract_id, je_number, n_lines, total_amount``.

    ``n_lines`` counts the lines that stand after the delivery; the total is 0 if none does and
    NULL if one cannot be summed. The running sum is taken over one row per journal and
    delivery, not over lines.
    """
    logs = _logs(out_dir)
    changes = read_log(spark, logs["changes"]).groupBy("extract_id", "je_number")
    changes = changes.agg(*[F.sum(c).alias(c) for c in [*_SUMS, "brought", "taken_back"]]).where("brought > 0 or taken_back > 0")
    times = read_log(spark, logs["deliveries"]).select("extract_id", "received_at")
    so_far = Window.partitionBy("je_number").orderBy("received_at", "extract_id").rowsBetween(Window.unboundedPreceding, 0)
    running = [F.sum(c).over(so_far) for c in _SUMS]
    return changes.join(times, "extract_id").select(
        "extract_id", "je_number", running[0].alias("n_lines"), _total(*running).alias("total_amount")
    )
