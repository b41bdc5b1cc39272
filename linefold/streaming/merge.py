"""Merging arriving files into keyed tables, and incremental ingest.

Each arriving file is applied once. A ledger (``<out>/files``) has the delivery
(the landing folder) that each file was taken from. Later parts of that delivery
are applied too; another delivery of the file adds nothing, also when both
arrive in one micro-batch.

Tables are Parquet, partitioned by ``load``: one load for each time that a
micro-batch is applied. Its ledger entries are written last, in one file, and
readers take only loads that the ledger has. So a load that was cut off never
shows, and a micro-batch that is in the ledger isn't applied again.

The per-key tables are merged by adding the batch's partial aggregates to the
newest load (a union and a two-phase aggregate), never by recomputing from
all files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.session import new_run_id
from linefold.sources import shop, tbl
from linefold.streaming.counts import read_line_stream

LEDGER = "file_name string, delivery string, batch_id bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, load string").parquet(path)


def read_newest(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """The newest load of a table that every load holds whole; before the first one it is empty."""
    newest = _read(spark, f"{out}/files", LEDGER).agg(F.max_by("load", "batch_id")).first()[0]
    return _read(spark, f"{out}/{name}", schema).where(F.col("load") == F.lit(newest)).drop("load")


def read_all_loads(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """The rows of all loads of a table that every load adds to."""
    loads = _read(spark, f"{out}/files", LEDGER).select("load").distinct()
    return _read(spark, f"{out}/{name}", schema).join(loads, "load", "left_semi").drop("load")


def _write(rows: DataFrame, path: str, load: str) -> None:
    rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("load").parquet(path)


def _landing_folder(path_col: str = "_path") -> F.Column:
    """The folder a physical file landed in (its delivery)."""
    return F.regexp_replace(F.col(path_col), "/[^/]*$", "")


def fresh_lines(batch: DataFrame, applied: DataFrame) -> DataFrame:
    """Lines of one delivery per file name, with that ``delivery``: the one that
    the ledger has, or else the first in the batch. So a delivery may arrive in
    several parts, and a second delivery of a file adds nothing."""
    delivered = batch.withColumn("delivery", _landing_folder())
    known = applied.groupBy("file_name").agg(F.min("delivery").alias("_known"))
    first = delivered.groupBy("file_name").agg(F.min("delivery").alias("_first"))
    chosen = first.join(known, "file_name", "left").select("file_name", F.coalesce("_known", "_first").alias("delivery"))
    return delivered.join(chosen, ["file_name", "delivery"]).select("file_name", "line_no", "value", "delivery")


def _with_path(lines: DataFrame) -> DataFrame:
    return lines.select("*", F.col("_metadata.file_path").alias("_path"))


def run_file_merge(
    spark: SparkSession,
    landing: str,
    out: str,
    tables: dict[str, str],
    apply: Callable[[DataFrame], dict[str, DataFrame]],
) -> None:
    """For every micro-batch of files landed since the last run, write what
    ``apply(fresh_lines)`` returns for each of ``tables`` (name and schema)."""
    for name, schema in {"files": LEDGER, **tables}.items():
        empty = spark.createDataFrame([], f"{schema}, load string")
        empty.write.mode("ignore").partitionBy("load").parquet(f"{out}/{name}")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        applied = _read(spark, f"{out}/files", LEDGER)
        if not applied.where(F.col("batch_id") == batch_id).isEmpty():
            return
        lines = fresh_lines(batch, applied).persist()
        try:
            if lines.isEmpty():
                return
            load = new_run_id()
            for name, rows in apply(lines.drop("delivery")).items():
                _write(rows, f"{out}/{name}", load)
            files = lines.select("file_name", "delivery", F.lit(batch_id).cast("bigint").alias("batch_id")).distinct()
            _write(files.repartition(1), f"{out}/files", load)
        finally:
            lines.unpersist()

    query = (
        _with_path(read_line_stream(spark, landing))
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{out}/_state/merge")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Per-customer profit -----------------------------------------------------------

PROFIT_STATE = "customer_id string, abs_profit decimal(28,4), net_profit decimal(28,4), n_lines bigint"


def customer_profit_upsert(spark: SparkSession, landing: str, out: str) -> None:
    """Merge arriving retail export files into ``<out>/profit`` keyed by
    customer_id (update existing customers, insert new ones)."""

    def apply(lines: DataFrame) -> dict[str, DataFrame]:
        delta = shop.sales(lines).groupBy("customer_id").agg(
            F.sum(F.abs("profit")).alias("abs_profit"),
            F.sum("profit").alias("net_profit"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        base = read_newest(spark, out, "profit", PROFIT_STATE)
        merged = base.unionByName(delta, allowMissingColumns=False).groupBy("customer_id").agg(
            F.sum("abs_profit").cast("decimal(28,4)").alias("abs_profit"),
            F.sum("net_profit").cast("decimal(28,4)").alias("net_profit"),
            F.sum("n_lines").cast("bigint").alias("n_lines"),
        )
        return {"profit": merged}

    run_file_merge(spark, landing, out, {"profit": PROFIT_STATE}, apply)


def read_customer_profit(spark: SparkSession, out: str) -> DataFrame:
    state = read_newest(spark, out, "profit", PROFIT_STATE)
    return state.select(
        "customer_id",
        F.col("abs_profit").cast("double").alias("abs_profit"),
        F.col("net_profit").cast("double").alias("net_profit"),
        "n_lines",
    )


# Customer order totals ---------------------------------------------------------

ORDER_TOTALS_STATE = "custkey bigint, best struct<name:string,line:string>, total decimal(28,2)"


def customer_order_totals_merge(spark: SparkSession, landing: str, out: str) -> None:
    """Merge arriving directories of customer and order files into
    ``<out>/totals``: per custkey the best customer line seen so far and the
    order total so far, so orders may arrive before their customer."""

    def apply(lines: DataFrame) -> dict[str, DataFrame]:
        routed = tbl.route_tbl_files(lines)
        cust = (
            tbl.classify_customer_lines(routed)
            .where("valid")
            .groupBy("custkey")
            .agg(F.max(F.struct(F.col("name"), F.col("value").alias("line"))).alias("best"))
            .select("custkey", "best", F.lit(None).cast("decimal(28,2)").alias("total"))
        )
        orders = (
            tbl.classify_order_lines(routed)
            .where("valid")
            .groupBy("custkey")
            .agg(F.sum("totalprice").cast("decimal(28,2)").alias("total"))
            .select("custkey", F.lit(None).cast("struct<name:string,line:string>").alias("best"), "total")
        )
        base = read_newest(spark, out, "totals", ORDER_TOTALS_STATE)
        merged = base.unionByName(cust).unionByName(orders).groupBy("custkey").agg(
            F.max("best").alias("best"), F.sum("total").cast("decimal(28,2)").alias("total")
        )
        return {"totals": merged}

    run_file_merge(spark, landing, out, {"totals": ORDER_TOTALS_STATE}, apply)


def read_customer_order_totals(spark: SparkSession, out: str) -> DataFrame:
    state = read_newest(spark, out, "totals", ORDER_TOTALS_STATE)
    return state.where(F.col("best").isNotNull()).select(
        "custkey",
        F.col("best.name").alias("name"),
        F.coalesce(F.col("total"), F.lit(0)).cast("double").alias("total"),
    )


# Incremental ingest of retail exports --------------------------------------------

INGEST_COLUMNS = [
    "file_name", "line_no", "row_id", "order_id", "order_date", "customer_id", "product_id", "quantity", "profit",
]
INGEST_SCHEMA = (
    "file_name string, line_no bigint, row_id bigint, order_id string, order_date date, "
    "customer_id string, product_id string, quantity bigint, profit decimal(18,4)"
)
REJECT_SCHEMA = "file_name string, line_no bigint, value string"


def shop_export_incremental_ingest(spark: SparkSession, landing: str, out: str) -> None:
    """Append typed rows of each new export file to ``<out>/sales`` and its
    invalid lines to ``<out>/rejects``; every file is ingested once."""

    def apply(lines: DataFrame) -> dict[str, DataFrame]:
        classified = shop.classify_shop(lines)
        return {
            "sales": classified.where(F.col("kind") == "valid").select(*INGEST_COLUMNS),
            "rejects": classified.where(F.col("kind") == "invalid").select("file_name", "line_no", "value"),
        }

    run_file_merge(spark, landing, out, {"sales": INGEST_SCHEMA, "rejects": REJECT_SCHEMA}, apply)


def read_ingested_sales(spark: SparkSession, out: str) -> DataFrame:
    return read_all_loads(spark, out, "sales", INGEST_SCHEMA)


def read_ingest_rejects(spark: SparkSession, out: str) -> DataFrame:
    return read_all_loads(spark, out, "rejects", REJECT_SCHEMA)
