"""Customer-file jobs: parse landed customer CSV files and keep a current customer table.

Files load in landing order (landed_at, then file_id).  The incremental load
stamps each load with an effective date: the first file with records gets the
load time ``now``; every later file with records gets midnight of the day after
the previous load's date; files without records change nothing.  Per customer id
the record from the latest load wins, and within a file the later line.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cdc
from ..operators.cleanse import flag_required
from ..operators.components import connected_components
from ..functions.utc import utc_midnight_plus
from ..operators.ordering import number_rows
from ..session import read_table, scratch_path
from ..sources.landed_csv import CUSTOMER_COLUMNS, with_header

FILES = "customer_files"
# Load time used to stamp the first load.
LOAD_TIME = datetime(2024, 7, 1, 12, 0, 0, tzinfo=timezone.utc)
FILE_ORDER = ("landed_at", "file_id")
CUSTOMER_VALUES = CUSTOMER_COLUMNS[1:]


def customer_records(files: DataFrame) -> DataFrame:
    """One row per data record: file_id, landed_at, line_no and the seven text columns."""
    return with_header(files, CUSTOMER_COLUMNS, keep=("file_id", "landed_at"))


def customer_rows(spark: SparkSession, tables: str) -> DataFrame:
    """All landed customer records, tagged with file and 1-based line number."""
    return customer_records(read_table(spark, tables, FILES)).select("file_id", "line_no", *CUSTOMER_COLUMNS)


def customer_identities(spark: SparkSession, tables: str) -> DataFrame:
    """For every customer record, the earliest record of the same customer and the customer's least id.

    Records belong together when they share an id or an email, also through other records."""
    files = read_table(spark, tables, FILES)
    value = lambda column: F.nullif(F.trim(column), F.lit(""))
    found = customer_records(files).select("file_id", "landed_at", "line_no", value("customer_id").alias("id"),
                                           F.lower(value("email")).alias("email"))
    path = scratch_path(spark, "customer-keys")
    found.write.parquet(path)
    by_id, by_email = F.concat(F.lit("id "), "id"), F.concat(F.lit("email "), "email")
    alone = F.concat_ws(" ", F.lit("record"), "file_id", "line_no")
    keyed = spark.read.schema(found.schema).parquet(path).withColumn("node", F.coalesce(by_id, by_email, alone))
    links = keyed.where("id is not null and email is not null").select(by_id.alias("a"), by_email.alias("b"))
    known = keyed.join(connected_components(links), "node", "left").withColumn("customer", F.coalesce("root", "node"))
    customers = known.groupBy("customer").agg(F.min(F.struct("landed_at", "file_id", "line_no")).alias("first"),
                                              F.min("id").alias("known_id"))
    return known.join(customers, "customer").select(
        "file_id", "line_no", F.col("first.file_id").alias("first_file_id"),
        F.col("first.line_no").alias("first_line_no"), "known_id")


def customer_key_check(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer record, flagged when it lacks an id or a name; none dropped."""
    recs = customer_records(read_table(spark, tables, FILES))
    return flag_required(recs, ("customer_id", "customer_name")).select(*CUSTOMER_COLUMNS, "isPkeyDataExist")


def quarantine_customers(files: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Split landed customer records: complete ones to ``accepted_path``, records missing
    an id or a name (with the reason and every column) to ``quarantine_path``, both as
    Parquet.  Returns the quarantine read back."""
    recs = customer_records(files)
    complete = F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull()
    recs.where(complete).write.mode("overwrite").parquet(accepted_path)
    reason = F.when(F.col("customer_id").isNull(), F.lit("missing_id")).otherwise(F.lit("missing_name"))
    recs.where(~complete).withColumn("reason", reason).write.mode("overwrite").parquet(quarantine_path)
    return files.sparkSession.read.parquet(quarantine_path)


def customer_incomplete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Records missing a key or a name, written to a quarantine apart from the accepted
    records; returns the quarantine."""
    from ..session import scratch_path
    root = scratch_path(spark, "customer-quarantine")
    out = quarantine_customers(read_table(spark, tables, FILES), f"{root}/accepted", f"{root}/rejected")
    return out.select("file_id", "line_no", "customer_id", "customer_name", "reason")


def customer_duplicate_ids_in_file(spark: SparkSession, tables: str) -> DataFrame:
    """(file, customer_id) pairs with more than one record, and how many of them differ."""
    recs = customer_records(read_table(spark, tables, FILES))
    per_value = recs.groupBy("file_id", *CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_value.groupBy("file_id", "customer_id").agg(
        F.sum("_n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_records"))
    return per_id.where(F.col("records") > 1)


def customer_first_appearance(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer id: the earliest landed file containing it and how many files do."""
    recs = customer_records(read_table(spark, tables, FILES))
    per_file = recs.select("customer_id", "file_id", "landed_at").distinct()
    agg = per_file.groupBy("customer_id").agg(
        F.min(F.struct("landed_at", "file_id")).alias("_first"), F.count(F.lit(1)).alias("files"))
    return agg.select("customer_id", F.col("_first.file_id").alias("first_file_id"),
                      F.col("_first.landed_at").alias("first_landed_at"), "files")


def latest_record_per_customer(recs: DataFrame) -> DataFrame:
    """Per customer id (null one group): the record of the latest file, later line winning."""
    order = [F.col("landed_at").desc(), F.col("file_id").desc(), F.col("line_no").desc()]
    return cdc.latest_per_key(recs, ["customer_id"], order)


def customer_latest_record(spark: SparkSession, tables: str) -> DataFrame:
    """Latest record per customer id across all landed files, with its file."""
    recs = customer_records(read_table(spark, tables, FILES))
    return latest_record_per_customer(recs).select(*CUSTOMER_COLUMNS, "file_id")


def file_effective_dates(files: DataFrame, recs: DataFrame, now: datetime = LOAD_TIME) -> DataFrame:
    """Per file: records and the effective date its load is stamped with (null without records).

    The k-th file with records (k = 0, 1, ... in landing order) is stamped ``now`` when
    k = 0 and midnight of ``now``'s day plus k days otherwise, which is what loading
    the files one after another produces.
    """
    counts = recs.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    per_file = files.select("file_id", "landed_at").join(counts, "file_id", "left").withColumn(
        "records", F.coalesce(F.col("records"), F.lit(0)).cast("bigint"))
    loaded = number_rows(per_file.where(F.col("records") > 0), [F.col(c).asc() for c in FILE_ORDER], "_load_no")
    start = F.lit(now).cast("timestamp")
    stamp = F.when(F.col("_load_no") == 1, start).otherwise(utc_midnight_plus(start, F.col("_load_no") - 1))
    stamped = loaded.select("file_id", stamp.alias("effective_date"))
    return per_file.join(stamped, "file_id", "left").select("file_id", "landed_at", "records", "effective_date")


def customer_batch_effective_dates(spark: SparkSession, tables: str) -> DataFrame:
    """The effective date the incremental load assigns to each landed file."""
    files = read_table(spark, tables, FILES)
    return file_effective_dates(files, customer_records(files))


def customer_batch_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Customers of the latest landed file with records: new, changed or unchanged
    against the table as it stood before that file."""
    files = read_table(spark, tables, FILES)
    recs = customer_records(files)
    # The batch is a single file, found by one global maximum (a scalar).
    # Compared as epoch microseconds, so no time-zone conversion touches the value.
    recs = recs.withColumn("_landed_us", F.unix_micros("landed_at"))
    last = recs.agg(F.max(F.struct("_landed_us", "file_id")).alias("m")).first()["m"]
    if last is None:
        return recs.sparkSession.createDataFrame([], "customer_id string, status string")
    at, fid = F.lit(last["_landed_us"]), F.lit(last["file_id"])
    is_batch = (F.col("_landed_us") == at) & (F.col("file_id") == fid)
    earlier = (F.col("_landed_us") < at) | ((F.col("_landed_us") == at) & (F.col("file_id") < fid))
    batch = latest_record_per_customer(recs.where(is_batch))
    before = latest_record_per_customer(recs.where(earlier)).select(
        F.col("customer_id").alias("_id"), F.lit(True).alias("_stored"),
        *[F.col(c).alias(f"_old_{c}") for c in CUSTOMER_VALUES])
    joined = batch.join(before, batch["customer_id"].eqNullSafe(before["_id"]), "left")
    same = F.lit(True)
    for c in CUSTOMER_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    status = (F.when(F.col("_stored").isNull(), F.lit("new"))
              .when(~same, F.lit("changed")).otherwise(F.lit("unchanged")))
    return joined.select("customer_id", status.alias("status"))


TABLE_COLUMNS = (*CUSTOMER_COLUMNS, "effective_date")


# Parts the customer table may hold before a load compacts them into one.
MAX_PARTS = 16
TABLE_ORDER = ("effective_date", "line_no")


def current_customers(rows: DataFrame) -> DataFrame:
    """Newest row per customer id (null one group) by effective date, then later line."""
    return cdc.latest_per_key(rows, ["customer_id"], cdc.newest_first(*TABLE_ORDER[:1], TABLE_ORDER[1:]))


def load_customer_batch(files: DataFrame, table, batch_id, now: datetime = LOAD_TIME,
                        max_parts: int = MAX_PARTS) -> None:
    """Load one micro-batch of landed customer files into the current customer table.

    Creates the table on the first load.  Files load in landing order; each file with
    records is stamped with the next effective date after the table's latest one
    (``now`` for the very first load), so the newest load always wins.  Effective dates
    only grow, so "newest by (effective date, line)" does not depend on the order rows
    are merged in: a load adds just its own newest rows as a part, readers merge the
    parts, and every ``max_parts`` loads the parts are compacted.  The latest effective
    date travels in the commit record.  A batch id already recorded is skipped, so a
    replay does not advance the date.
    """
    if table.applied(batch_id):
        return
    recs = customer_records(files)
    info = table.info()
    mark = info["extra"].get("mark")
    counts = recs.groupBy("file_id", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    loads = number_rows(counts, [F.col(c).asc() for c in FILE_ORDER], "_load_no")
    loaded = loads.count()
    if loaded == 0:
        return
    if mark is None:
        start = F.lit(now).cast("timestamp")
        stamp = F.when(F.col("_load_no") == 1, start).otherwise(utc_midnight_plus(start, F.col("_load_no") - 1))
        utc_now = now.astimezone(timezone.utc)
        last = utc_now if loaded == 1 else datetime.combine(utc_now.date(), datetime.min.time(), timezone.utc) \
            + timedelta(days=loaded - 1)
    else:
        previous = datetime.fromisoformat(mark).astimezone(timezone.utc)
        stamp = utc_midnight_plus(F.lit(previous).cast("timestamp"), F.col("_load_no"))
        last = datetime.combine(previous.date(), datetime.min.time(), timezone.utc) + timedelta(days=loaded)
    dates = loads.select("file_id", stamp.alias("effective_date"))
    stamped = recs.join(dates, "file_id").select(*CUSTOMER_COLUMNS, "effective_date", "line_no")
    newest = current_customers(stamped)
    extra = {"mark": last.isoformat()}
    if not info["parts"]:
        table.commit(newest, batch=batch_id, extra=extra)
    elif len(info["parts"]) < max_parts:
        table.append(newest, batch=batch_id, extra=extra)
    else:
        table.commit(current_customers(cdc.union_batches(table.read(), newest)), batch=batch_id, extra=extra)


def read_customers(table) -> DataFrame:
    """The customer table's current rows (parts merged)."""
    if not table.exists():  # no file had records yet
        texts = ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)
        return table.spark.createDataFrame([], f"{texts}, effective_date timestamp").select(*TABLE_COLUMNS)
    return current_customers(table.read()).select(*TABLE_COLUMNS)


def customer_incremental(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                         archive_dir: str | None = None, now: datetime = LOAD_TIME,
                         max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Load every landed customer-file table in folder ``landing`` (files matching
    ``file_glob``, or the part files of the table folder it names) not loaded before, in order,
    into the versioned customer table at ``table_path``; returns the current table."""
    from ..sinks.versioned import VersionedTable
    from ..streaming.landing import ingest_available, landed_source
    table = VersionedTable(spark, table_path)
    landing, options = landed_source(spark, landing, file_glob)
    schema = spark.read.options(**options).parquet(landing).schema
    ingest_available(spark, landing, schema, lambda df, bid: load_customer_batch(df, table, bid, now),
                     checkpoint, max_files_per_trigger=max_files_per_trigger, archive_dir=archive_dir,
                     options=options)
    return read_customers(table)


def customer_csv_folder_incremental(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                                    archive_dir: str | None = None, now: datetime = LOAD_TIME,
                                    file_glob: str | None = "*.csv",
                                    max_files_per_trigger: int | None = None,
                                    max_parts: int = MAX_PARTS) -> DataFrame:
    """Load customer CSV files landing in folder ``landing`` into the versioned customer
    table, each file once and in landing order (modification time), archiving consumed
    files to ``archive_dir`` after their batch commits; returns the current table."""
    from ..sinks.versioned import VersionedTable
    from ..sources.landed_files import stream_landed_files
    from ..streaming.landing import named_batches
    table = VersionedTable(spark, table_path)
    files = stream_landed_files(spark, landing, file_glob, max_files_per_trigger, archive_dir)
    query = (files.writeStream.foreachBatch(named_batches(
        spark, lambda df, bid: load_customer_batch(df, table, bid, now, max_parts), checkpoint))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_customers(table)


def customer_incremental_load(spark: SparkSession, tables: str) -> DataFrame:
    """Current customer table after loading all landed customer files, with effective dates."""
    from ..session import scratch_path
    out = customer_incremental(spark, tables, scratch_path(spark, "customers"),
                               scratch_path(spark, "customers-checkpoint"), file_glob=f"{FILES}.parquet")
    return out.select(*TABLE_COLUMNS)


def customer_csv_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """Customer records exported as CSV with a header and read back with inferred column types."""
    from ..session import scratch_path
    from ..sinks.files import write_csv
    from ..sources.files import scan_csv_inferred
    out = scratch_path(spark, "customer-csv")
    write_csv(customer_records(read_table(spark, tables, FILES)).select(*CUSTOMER_COLUMNS), out)
    return scan_csv_inferred(spark, out)


# A whole number with an optional sign and outer spaces.
WHOLE_NUMBER = r"^ *[+-]?[0-9]+ *\z"


def plain_number(text):
    """A whole number's text without plus sign, leading zeros and outer spaces."""
    short = F.regexp_replace(F.trim(text), r"^\+?(-?)0*([0-9]+)\z", "$1$2")
    return F.when(short == "-0", F.lit("0")).otherwise(short)


def customer_key_check_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """The key check on files read with inferred types: in each file, a column whose values are all
    whole numbers is read as numbers, which costs ids their leading zeros."""
    recs = customer_records(read_table(spark, tables, FILES))
    types = recs.groupBy("file_id").agg(*[
        F.bool_and(F.coalesce(F.col(c).rlike(WHOLE_NUMBER), F.lit(True))).alias(f"_numeric_{c}") for c in CUSTOMER_COLUMNS])
    typed = recs.join(types, "file_id").select("file_id", "line_no", *[
        F.when(F.col(f"_numeric_{c}"), plain_number(F.col(c))).otherwise(F.col(c)).alias(c) for c in CUSTOMER_COLUMNS])
    return flag_required(typed, ("customer_id", "customer_name"))


def customer_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every period in which a customer's record held the same values, from the landing of the file
    that brought them to the landing of the file that changed them (null while they still hold)."""
    recs = customer_records(read_table(spark, tables, FILES))
    per_file = cdc.latest_per_key(recs, ["customer_id", "file_id"], [F.col("line_no").desc()])
    # One row per customer and file is left, so a customer's window grows with the files only.
    files = Window.partitionBy("customer_id").orderBy(*FILE_ORDER)
    values = F.struct(*CUSTOMER_VALUES)
    before = F.lag(values).over(files)
    started = per_file.withColumn("_starts", before.isNull() | ~values.eqNullSafe(before)).where("_starts")
    return started.select(*CUSTOMER_COLUMNS, "file_id", F.col("landed_at").alias("valid_from"),
                          F.lead("landed_at").over(files).alias("valid_to"))
