"""Continuous cleaning of the order feed.

The feed is a folder of Parquet files read as a stream in arrival order;
each row carries its arrival mark (how often the query was started, then the
time of its batch).  One stateful aggregation keeps, per order id in Spark's state
store, the best copy by the survivor order, the first arrival and the number
of copies seen; a second group (scope ``all``) keeps the newest arrival and the
running row count.  Per micro-batch the state is updated only for the ids in that
batch, so the cost of a batch does not grow with the history.

``FeedCleaner`` receives the updated groups of each batch in
``foreachBatch``.  An order id is new exactly when its first arrival comes
after the newest arrival of earlier batches; a new id's survivor is then
final, because every copy of it arrived in this batch and later copies can
only sort after it.  Ids seen before are ignored (a later copy never
replaces or adds to a decided order; null ids count as one id).  New orders
are tagged with their outcome and appended to the clean table, the orphan
quarantine, the per-batch ledger and the running per-country totals.

Every output of batch ``N`` lives in a ``batch=N`` folder written in
overwrite mode, and a batch only reads folders of earlier batches.  A batch
replayed after a stop recomputes the same state update and rewrites exactly
the same folders, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from orderwash.functions.columns import money_sum, nulls_last, strict_timestamp, usable_amount
from orderwash.plans.cleaning import (
    BAD_AMOUNT,
    BAD_TIMESTAMP,
    CLEAN,
    CLEAN_COLUMNS,
    LEDGER_COLUMNS,
    ORPHAN,
    SURVIVOR_ORDER,
)
from orderwash.session import conf_scope, use_utc
from orderwash.sources.tables import CUSTOMER_VERSIONS_SCHEMA, ORDER_ROWS_SCHEMA

CLEAN_TABLE = "clean"
QUARANTINE = "orphans"
LEDGER = "ledger"
TOTALS = "country_totals"
PROGRESS = "progress"
CUSTOMER_IDS = "customer_ids"
ARRIVAL = "arrival"
CLEAN_ORDERS_DDL = "customer_id bigint, order_id bigint, product_id bigint, amount double, country string, ts timestamp"
LEDGER_DDL = "rows_in bigint, survivors bigint, bad_amount bigint, bad_timestamp bigint, orphan bigint, clean bigint"
# State store for the per-order state: RocksDB keeps it off the executor heap and
# checkpoints it incrementally, which suits a state that holds every order id.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Counting the rows of the state costs a lookup for every write; the cleaner keeps its own count.
ROCKSDB_SETTINGS = {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}

# Streams turn adaptive execution off, also for the ordinary joins and writes of a batch.  Looking for the best
# encoding of cached rows takes longer than all they are cached for.
BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true", "spark.sql.inMemoryColumnarStorage.compressed": "false"}


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1, schema: StructType = ORDER_ROWS_SCHEMA,
              out_dir: str | None = None) -> DataFrame:
    """The feed folder as a stream, oldest files first, with each row's arrival mark.

    Pins the session time zone to UTC: order times are wall-clock strings read as UTC.

    The mark is the time at which the row's batch began, which Spark keeps for a
    replay.  It doesn't depend on file names or times, so files may land late or at the same time.
    With ``out_dir``, the outputs of earlier runs, marks are higher than all of those, whatever the clock says.
    """
    use_utc(spark)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "3650d")  # by default, files a week older than the newest are passed over
        .parquet(path)
    )
    # Epoch microseconds, zero padded, so marks compare as text whatever the session time zone.
    mark = F.format_string("%020d", F.unix_micros(F.current_timestamp()))
    return stream.select(*schema.fieldNames(), F.concat(F.lit(_start_mark(spark, out_dir)), mark).alias(ARRIVAL))


def _start_mark(spark: SparkSession, out_dir: str | None) -> str:
    """The part of arrival marks that rises with each start; a letter sorts after the digits of marks without it."""
    last = _latest(spark, f"{out_dir.rstrip('/')}/{PROGRESS}", "last_arrival string").first() if out_dir else None
    starts = int(last.last_arrival[1:11]) if last and last.last_arrival and last.last_arrival.startswith("s") else 0
    return f"s{starts + 1:010d}-"


def order_state(feed: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Per order id: best copy, first arrival and copies seen; plus one ``all`` group, which has the last arrival too.

    Meant to run as a stateful streaming aggregation in update mode.  It is
    aggregated partially before the shuffle, so the ``all`` group and any
    hot order id stay cheap.  A feed of ``customers`` adds a group for each customer.

    State rows are kept small, as there is one for every order id ever seen: the best copy's values stand in its sort
    key only (``best_copy`` takes them out), and orders have no last arrival, which the ``all`` group knows.
    """
    payload = SURVIVOR_ORDER
    nothing = [F.lit(None).cast(ORDER_ROWS_SCHEMA[c].dataType).alias(c) for c in payload]
    # The rows that are only counted are read without their columns.
    rows = (feed.select(F.lit("order").alias("scope"), F.col("order_id").alias("key"), *payload, ARRIVAL)
            .union(feed.select(F.lit("all"), F.lit(None).cast("bigint"), *nothing, ARRIVAL)))
    if customers is not None:
        rows = rows.union(customers.select(F.lit("customer"), "customer_id", *nothing, ARRIVAL))
    # Sorting compares the start of the first column, so the key comes before the few scopes.
    return rows.groupBy("key", "scope").agg(
        F.min(F.when(F.col("scope") == "order", F.struct(*nulls_last(*payload)))).alias("best"),
        F.min(ARRIVAL).alias("first_arrival"),
        F.max(F.when(F.col("scope") != "order", F.col(ARRIVAL))).alias("last_arrival"),
        F.count(F.lit(1)).alias("seen"),
    )


def best_copy() -> list[Column]:
    """The columns of the best copy in a row of ``order_state``."""
    return [F.col(f"best._v{i}").alias(c) for i, c in enumerate(SURVIVOR_ORDER)]


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest batch folder of an output (the running figures)."""
    every = _read_or_empty(spark, path, f"{schema}, batch int")
    return every.filter(F.col("batch") == every.select(F.max("batch")).scalar()).drop("batch")


class FeedCleaner:
    """The ``foreachBatch`` handler: turns one batch of state updates into appended outputs."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.out}/{name}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def before(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        """What the batch before this one wrote; no other folder is looked at."""
        return _read_or_empty(spark, self.path(name, batch_id - 1), schema)

    def known_customers(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> DataFrame:
        return spark.read.parquet(self.path(CUSTOMER_IDS))

    def write_orders(self, clean: DataFrame, orphans: DataFrame, batch_id: int) -> None:
        clean.write.mode("overwrite").parquet(self.path(CLEAN_TABLE, batch_id))
        orphans.write.mode("overwrite").parquet(self.path(QUARANTINE, batch_id))

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        with conf_scope(spark, BATCH_SETTINGS):
            previous = self.before(spark, PROGRESS, batch_id, "rows_total bigint, last_arrival string").first()
            rows_before, newest_before = previous or (0, None)
            rows = self.rows_of(updates, newest_before)
            try:
                self._handle(rows, rows_before, newest_before, batch_id)
            finally:
                rows.unpersist()

    def rows_of(self, updates: DataFrame, newest_before: str | None) -> DataFrame:
        """The updated groups as flat rows; ``new`` are those that earlier batches, up to that arrival mark, didn't have."""
        new = F.lit(True) if newest_before is None else F.col("first_arrival") > F.lit(newest_before)
        return (updates.select("scope", "key", *best_copy(), "last_arrival", F.when(F.col("scope") == "all", F.col("seen")).alias("rows_total"), new.alias("new"))
                .withColumn("ts", strict_timestamp("ts")))

    def _handle(self, rows: DataFrame, rows_before: int, newest_before: str | None, batch_id: int) -> None:
        spark = rows.sparkSession
        known = self.known_customers(spark, rows, batch_id).withColumn("known_customer", F.lit(True))
        outcome = (F.when(~usable_amount("amount"), F.lit(BAD_AMOUNT))
                   .when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
                   .when(F.col("known_customer").isNull(), F.lit(ORPHAN))
                   .otherwise(F.lit(CLEAN)))
        # All figures and outputs of the batch come from these rows, so that the state is updated in one pass.
        tagged = rows.join(known, "customer_id", "left").select(
            "customer_id", F.col("key").alias("order_id"), "product_id", "amount", "country", "ts", "last_arrival", "rows_total",
            F.when((F.col("scope") == "order") & F.col("new"), outcome).alias("outcome")).persist()
        try:
            figures = tagged.agg(
                F.count(F.lit(1)).alias("updates"),
                F.max("last_arrival").alias("newest"),
                F.max("rows_total").alias("rows_total"),
                F.count("outcome").alias("survivors"),
                *[F.count_if(F.col("outcome") == o).alias(o) for o in (BAD_AMOUNT, BAD_TIMESTAMP, ORPHAN, CLEAN)],
            ).first()
            newest = figures.newest or newest_before
            if newest_before is not None and newest <= newest_before and figures.updates:
                raise RuntimeError("the clock went back while the feed was read; start the query again to process this batch")
            rows_total = rows_before if figures.rows_total is None else figures.rows_total
            clean, orphans = (tagged.filter(F.col("outcome") == o).select("customer_id", "order_id", "product_id", "amount", "country", "ts")
                              for o in (CLEAN, ORPHAN))
            self.write_orders(clean, orphans, batch_id)
            ledger = (rows_total - rows_before, figures.survivors, *[figures[o] for o in (BAD_AMOUNT, BAD_TIMESTAMP, ORPHAN, CLEAN)])
            spark.createDataFrame([ledger], LEDGER_DDL).write.mode("overwrite").parquet(self.path(LEDGER, batch_id))
            self._update_totals(spark, tagged, batch_id)
        finally:
            tagged.unpersist()
        spark.createDataFrame([(rows_total, newest)], "rows_total bigint, last_arrival string") \
            .write.mode("overwrite").parquet(self.path(PROGRESS, batch_id))

    def _update_totals(self, spark: SparkSession, tagged: DataFrame, batch_id: int) -> None:
        """Running totals per order country after this batch: the previous totals plus this batch."""
        schema = "country string, revenue decimal(18,2), orders bigint"
        previous = self.before(spark, TOTALS, batch_id, schema)
        delta = tagged.filter(F.col("outcome") == CLEAN).groupBy("country").agg(
            money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        totals = previous.unionByName(delta).groupBy("country").agg(
            F.sum("revenue").cast("decimal(18,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))
        totals.write.mode("overwrite").parquet(self.path(TOTALS, batch_id))


class WaitingFeedCleaner(FeedCleaner):
    """Cleans orders while customers arrive as a second stream: an order waits until its customer is known.

    Each batch writes the customers it brings, and all orders that still wait, so that it reads only the waiting orders of
    the batch before.  Only new customers can release those.
    """

    def rows_of(self, updates: DataFrame, newest_before: str | None) -> DataFrame:
        # Kept, since they are read for the customers first and then for the orders.
        return super().rows_of(updates, newest_before).persist()

    def known_customers(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> DataFrame:
        arrived = rows.filter("scope = 'customer' AND new AND key IS NOT NULL").select(F.col("key").alias("customer_id"))
        arrived.write.mode("overwrite").parquet(self.path(CUSTOMER_IDS, batch_id))
        return spark.read.parquet(self.path(CUSTOMER_IDS)).select("customer_id")

    def write_orders(self, clean: DataFrame, orphans: DataFrame, batch_id: int) -> None:
        spark = clean.sparkSession
        waiting = self.before(spark, QUARANTINE, batch_id, CLEAN_ORDERS_DDL)
        arrived = spark.read.parquet(self.path(CUSTOMER_IDS, batch_id))
        released = waiting.join(arrived, "customer_id", "left_semi").select(*CLEAN_COLUMNS)
        still = waiting.join(arrived, "customer_id", "left_anti").select(*CLEAN_COLUMNS)
        super().write_orders(clean.union(released), orphans.union(still), batch_id)


def start_feed_cleaning(feed: DataFrame, latest: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True, state_store: str | None = ROCKSDB_STATE_STORE) -> StreamingQuery:
    """Start cleaning ``feed`` (from ``read_feed``) into ``out_dir``; progress and state go to ``checkpoint``.

    The current customer ids are written once beside the outputs, so every
    batch joins against the same fixed lookup.  ``state_store`` names the
    state store provider for this query (RocksDB by default; ``None`` keeps
    the session's); a restarted query must use the provider it started with.
    """
    cleaner = FeedCleaner(out_dir)
    ids_path = cleaner.path(CUSTOMER_IDS)
    spark = latest.sparkSession
    use_utc(spark)
    try:
        spark.read.parquet(ids_path).schema
    except AnalysisException:
        latest.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct() \
            .write.mode("overwrite").parquet(ids_path)
    return _start(order_state(feed), cleaner, checkpoint, available_now, state_store)


def _start(state: DataFrame, cleaner: FeedCleaner, checkpoint: str, available_now: bool, state_store: str | None) -> StreamingQuery:
    spark = state.sparkSession
    writer = state.writeStream.outputMode("update").foreachBatch(cleaner).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if state_store is None:
        return writer.start()
    with conf_scope(spark, {STATE_STORE_SETTING: state_store, **ROCKSDB_SETTINGS}):
        return writer.start()


def _read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).drop("batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def streamed_clean_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the stream has accepted so far, in the clean-orders form."""
    return _read_all(spark, f"{out_dir.rstrip('/')}/{CLEAN_TABLE}", CLEAN_ORDERS_DDL).select(*CLEAN_COLUMNS)


def streamed_orphans(spark: SparkSession, out_dir: str) -> DataFrame:
    """The orphan quarantine filled by the stream so far."""
    return _read_all(spark, f"{out_dir.rstrip('/')}/{QUARANTINE}", CLEAN_ORDERS_DDL).select(*CLEAN_COLUMNS)


def orders_and_waiting(spark: SparkSession, out_dir: str) -> DataFrame:
    """All valid orders of two streams so far; ``released`` tells whether the customer has arrived."""
    waiting = _latest(spark, f"{out_dir.rstrip('/')}/{QUARANTINE}", CLEAN_ORDERS_DDL).select(*CLEAN_COLUMNS)
    return streamed_clean_orders(spark, out_dir).withColumn("released", F.lit(True)).union(waiting.withColumn("released", F.lit(False)))


def streamed_revenue_by_country(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest running per-country totals."""
    path = f"{out_dir.rstrip('/')}/{TOTALS}"
    return _latest(spark, path, "country string, revenue decimal(18,2), orders bigint")


def streamed_quality_ledger(spark: SparkSession, out_dir: str, versions: DataFrame, latest: DataFrame,
                            products: DataFrame) -> DataFrame:
    """The data-quality ledger summed over every batch processed so far."""
    per_batch = _read_all(spark, f"{out_dir.rstrip('/')}/{LEDGER}", LEDGER_DDL)
    totals = per_batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ("rows_in", "survivors", "bad_amount", "bad_timestamp", "orphan", "clean")])
    c = F.col

    def count_of(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    customers_start, clean_customers = count_of(versions), count_of(latest)
    return totals.select(
        c("rows_in").alias("orders_start"),
        customers_start.alias("customers_start"),
        count_of(products).alias("products_start"),
        c("survivors").alias("orders_after_dedup"),
        (c("rows_in") - c("survivors")).alias("duplicates_removed"),
        c("bad_amount").alias("bad_amount_removed"),
        (c("survivors") - c("bad_amount")).alias("orders_after_amount_filter"),
        c("bad_timestamp").alias("bad_timestamp_removed"),
        (c("survivors") - c("bad_amount") - c("bad_timestamp")).alias("orders_after_ts_filter"),
        (customers_start - clean_customers).alias("customer_dupes_removed"),
        clean_customers.alias("clean_customers_count"),
        c("orphan").alias("orphans_set_aside"),
        c("clean").alias("clean_rows_remaining"),
    ).select(*LEDGER_COLUMNS)


def hourly_revenue_watermarked(feed: DataFrame, lateness: str = "6 hours", window: str = "1 hour") -> DataFrame:
    """Hourly revenue by order time over the feed, closing windows after ``lateness``.

    Rows that arrive after their window closed are dropped by the watermark.
    Copies of an order arriving within the lateness are counted once.  As
    with any chain of stateful operators in Structured Streaming, a batch
    filters late rows against the previous batch's watermark, so a late row
    is dropped from the batch after the one that moved the watermark past it.
    """
    timed = (
        feed.filter(usable_amount("amount"))
        .withColumn("event_ts", strict_timestamp("ts"))
        .filter(F.col("event_ts").isNotNull())
        .withWatermark("event_ts", lateness)
        .dropDuplicatesWithinWatermark(["order_id"])
    )
    return timed.groupBy(F.window("event_ts", window)).agg(
        money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "revenue", "orders")


def clean_feed(spark: SparkSession, feed_path: str, customers: DataFrame, out_dir: str, checkpoint: str,
               files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start cleaning the order files landing in ``feed_path`` against the customer export.

    ``customers`` is the raw customer export; its current versions are the
    fixed lookup.  Results accumulate under ``out_dir`` (read them with the
    ``streamed_*`` functions); restart with the same ``checkpoint`` to resume.
    """
    from orderwash.plans.cleaning import latest_customers

    feed = read_feed(spark, feed_path, files_per_batch, out_dir=out_dir)
    return start_feed_cleaning(feed, latest_customers(customers), out_dir, checkpoint, available_now)


def clean_two_feeds(spark: SparkSession, orders_path: str, customers_path: str, out_dir: str, checkpoint: str, files_per_batch: int = 1,
                    available_now: bool = True) -> StreamingQuery:
    """Start cleaning order files while customer files land too; orders wait for their customer, however long.

    Read the results with ``orders_and_waiting``; restart with the same ``checkpoint`` to resume.
    """
    orders = read_feed(spark, orders_path, files_per_batch, out_dir=out_dir)
    customers = read_feed(spark, customers_path, files_per_batch, CUSTOMER_VERSIONS_SCHEMA, out_dir)
    return _start(order_state(orders, customers), WaitingFeedCleaner(out_dir), checkpoint, available_now, ROCKSDB_STATE_STORE)
