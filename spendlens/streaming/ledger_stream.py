"""Streaming ledger load and streaming per-account results.

Statement files land over time, late corrections included.  The streams
read landed lines of both layouts, label them with the same expressions as
the batch ledger build, and keep stored tables current per micro-batch:

* :func:`start_ledger_stream` appends ledger rows and rejected lines.
* :func:`start_result_stream` keeps a result, such as daily spending per
  account, in a stored table with one row per key.

Each batch is summed up and added to the stored sums, which makes late data free:
a correction landing months after its transaction day changes that day's sum, and
no state store or watermark has to hold every (account, day) forever.  Restarts
resume from the checkpoint, and a re-run batch counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators.filters import is_spending
from spendlens.operators.landing import redact_columns
from spendlens.operators.ledger import build_ledger, rejected_lines
from spendlens.operators.recurring import recurring_filter, with_average
from spendlens.operators.totals import cash_flow_of_totals, daily_totals, merge_totals, total_measures
from spendlens.rules import RuleSet
from spendlens.sources.statements import unify_statement_layouts
from spendlens.sources.stored import current_note, current_run, publish
from spendlens.streaming.batch_log import ATTEMPT, append_batch, read_batches
from spendlens.workspace import new_run_folder

SUM_TYPE = "decimal(28,2)"


def read_landed_lines(
    spark: SparkSession,
    statement_dir: str,
    amount_dir: str | None,
    statement_schema,
    amount_schema=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of unified lines from folders where statement files land.

    Files are taken oldest first (by landing time of the file).
    """

    def stream(path, schema):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    lines = stream(statement_dir, statement_schema)
    amounts = stream(amount_dir, amount_schema) if amount_dir else None
    return unify_statement_layouts(lines, amounts)


def _start(
    df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_ledger_stream(
    unified: DataFrame,
    rules: RuleSet,
    ledger_table: str,
    rejected_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each micro-batch's ledger rows and rejected lines to stored tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(build_ledger(batch, rules), ledger_table, batch_id)
        # Read again, but only the few columns needed: cheaper than keeping whole batches in memory.
        append_batch(rejected_lines(batch), rejected_table, batch_id)

    return _start(unified, handle, checkpoint, available_now)


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows a stream has stored so far, each micro-batch counted once."""
    return read_batches(spark, table).drop(ATTEMPT)


# Results kept current ----------------------------------------------------------

def _added_up(parts: DataFrame, keys: Sequence[str], least: Sequence[str] = ()) -> DataFrame:
    """One row per key: the smallest of each column in ``least``, the sum of every other."""
    kinds = dict(parts.dtypes)
    sums = [F.sum(c).cast(kinds[c]).alias(c) for c in parts.columns if c not in (*keys, *least)]
    return parts.groupBy(*keys).agg(*sums, *[F.min(c).alias(c) for c in least])


class KeptResult(NamedTuple):
    """A result that each micro-batch brings up to date.

    ``measure`` sums a batch's ledger rows up, ``merge`` joins such sums into one row
    per key, and ``finish`` turns them into the result.
    """

    measure: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _daily(ledger: DataFrame) -> DataFrame:
    spending = ledger.where(is_spending()).groupBy("account_key", F.to_date("txn_ts").alias("day"))
    return spending.agg(F.sum("debit").cast(SUM_TYPE).alias("total_spending"))


def _recurring_profile(ledger: DataFrame) -> DataFrame:
    sample = F.struct("txn_seq", "description")
    return ledger.where(is_spending()).groupBy("account_key", "merchant").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("debit").cast(SUM_TYPE).alias("total_amount"),
        F.min(F.when(F.col("description").isNotNull(), sample)).alias("sample"),
    )


def _recurring(profile: DataFrame) -> DataFrame:
    told = profile.withColumn("sample_description", F.col("sample.description"))
    return recurring_filter(with_average(told, ["account_key"]))


#: Spending per account and day.
DAILY_SPENDING = KeptResult(_daily, lambda parts: _added_up(parts, ["account_key", "day"]), lambda sums: sums)
#: Headline numbers per account.
CASH_FLOW = KeptResult(
    lambda ledger: ledger.groupBy("account_key").agg(*total_measures()),
    lambda parts: merge_totals(parts, ["account_key"]),
    lambda sums: cash_flow_of_totals(sums, ["account_key"]),
)
#: Small recurring charges per account.
RECURRING_CHARGES = KeptResult(
    _recurring_profile, lambda parts: _added_up(parts, ["account_key", "merchant"], ["sample"]), _recurring
)
#: The totals that reports over whole days read.
DAILY_TOTALS = KeptResult(daily_totals, merge_totals, lambda sums: sums)


def update_result(ledger: DataFrame, kept: KeptResult, place: str, batch: str) -> None:
    """Bring the tables stored at ``place`` up to date with the ledger rows of one batch.

    The sums and the result are replaced as a whole, one after the other.  The sums
    remember which ``batch`` came last, so one that runs again after a stop counts once.
    """
    spark, sums = ledger.sparkSession, f"{place.rstrip('/')}/sums"
    last = current_note(spark, sums)
    if last != batch:
        parts = kept.measure(ledger)
        if last is not None:
            parts = parts.unionByName(spark.read.parquet(current_run(spark, sums)))
        run = new_run_folder(sums)
        kept.merge(parts).write.parquet(run)
        publish(spark, sums, run, batch)
    run = new_run_folder(f"{place.rstrip('/')}/result")
    kept.finish(spark.read.parquet(current_run(spark, sums))).write.parquet(run)
    publish(spark, f"{place.rstrip('/')}/result", run)


def start_result_stream(
    unified: DataFrame, rules: RuleSet, kept: KeptResult, place: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``kept`` current at ``place`` as files land; read it with :func:`read_result`.

    Every micro-batch writes the result anew, so let one take in many files.  Only
    one stream may write to a place.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        update_result(build_ledger(batch, rules), kept, place, f"{stream}/{batch_id}")

    return _start(unified, handle, checkpoint, available_now)


def read_result(spark: SparkSession, place: str) -> DataFrame:
    """The current result stored at ``place``."""
    return spark.read.parquet(current_run(spark, f"{place.rstrip('/')}/result"))


# Sanitized files as they land ---------------------------------------------------

def start_sanitize_stream(
    lines: DataFrame, dst: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write each landed statement batch, less sensitive columns, as headed CSV.

    Uses Spark's file sink, whose commit log makes the folder exactly-once
    across stops and restarts; read it back with a batch reader on ``dst``.
    """
    text = redact_columns(lines)
    text = text.select(*[F.col(c).cast("string").alias(c) for c in text.columns])
    writer = (
        text.writeStream.format("csv")
        .option("path", dst)
        .option("checkpointLocation", checkpoint)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Keyed merge --------------------------------------------------------------------

def merge_into_ledger(batch: DataFrame, table: str, batch_id: int) -> None:
    """Merge one batch of ledger rows into the stored ledger keyed by txn_seq.

    The batch is appended to the table's log as it is; :func:`current_ledger` keeps,
    per txn_seq, one of the rows written last, so a re-landed line replaces
    its earlier copy and re-running a merge changes nothing.
    """
    append_batch(batch, table, batch_id)


def current_ledger(spark: SparkSession, table: str) -> DataFrame:
    """One row per txn_seq: the newest merged version of each line. Lines without txn_seq are left out."""
    newest_first = Window.partitionBy("txn_seq").orderBy(F.desc(ATTEMPT))
    rows = read_batches(spark, table).where(F.col("txn_seq").isNotNull())
    return rows.withColumn("_version", F.row_number().over(newest_first)).where("_version = 1").drop("_version", ATTEMPT)


def compact_ledger(spark: SparkSession, table: str, place: str) -> DataFrame:
    """Store the merged ledger with one row per txn_seq in place of what ``place`` held, and read it back.

    Run it now and then, so that reports needn't sort out versions.
    """
    run = new_run_folder(place)
    current_ledger(spark, table).write.parquet(run)
    publish(spark, place, run)
    return spark.read.parquet(run)
