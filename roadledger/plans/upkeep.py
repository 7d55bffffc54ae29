"""Storage and maintenance jobs: landed-file loads, NDJSON round trip, the partitioned
store, snapshot-by-snapshot replay, and incremental upkeep of history and enrichment.
"""

from __future__ import annotations

from datetime import timedelta
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roadledger.operators import asof, landed, merge
from roadledger.operators import history as H
from roadledger.operators.requests import lookback_bound
from roadledger.plans.warehouse import INCREMENTAL_CUTOFF, Warehouse
from roadledger.schemas import OBSERVATION, STATE
from roadledger.session import configure, run_folder, work_root
from roadledger.sinks.ndjson import read_ndjson, write_ndjson
from roadledger.sinks.observation_store import ObservationStore
from roadledger.sinks.table_store import FileSystem, TableStore
from roadledger.sources.tables import Tables

HISTORY_BUCKETS = 64
LOOKBACK = timedelta(days=2)


def landed_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: whether a strict load accepts it, and its first bad line and reason."""
    return landed.file_verdicts(Tables(configure(spark), folder).lines)


def load_landed(lines: DataFrame, store: ObservationStore, reports: TableStore) -> tuple[DataFrame, int]:
    """Append the rows of accepted files to ``store``; report rejected files.

    Each file is its own load, so loading a file again replaces its rows
    instead of adding them twice. Returns the rejected-file report and the
    number of rows appended.
    """
    verdicts = reports.write("landed_file_verdicts", landed.file_verdicts(lines))
    rows = landed.accepted_rows(lines, verdicts)
    appended = store.append(rows, load_id=landed.load_id_of(F.col("file_name")))
    rejected = verdicts.where(~F.col("accepted")).select("file_name", "first_bad_line", "reason")
    return rejected, appended


def landed_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly load landed files into a new observation store; return the appended rows."""
    configure(spark)
    root = run_folder(spark, "landed_file_load")
    store = ObservationStore(spark, f"{root}/observations")
    load_landed(Tables(spark, folder).lines, store, TableStore(spark, f"{root}/tables"))
    return store.read()


def ndjson_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Land the observation log as NDJSON and read it back with the declared schema."""
    configure(spark)
    path = f"{run_folder(spark, 'ndjson_round_trip')}/observations"
    write_ndjson(Tables(spark, folder).observations, path)
    return read_ndjson(spark, path, OBSERVATION)


def partitioned_observation_store(spark: SparkSession, folder: str) -> DataFrame:
    """Append the log to an empty store partitioned by snapshot date; rows and snapshots per day."""
    configure(spark)
    store = ObservationStore(spark, f"{run_folder(spark, 'observation_store')}/observations")
    store.append(Tables(spark, folder).observations)
    back = store.read(with_partitions=True)
    return back.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("snapshot_id").alias("snapshots"))


def note_name(snapshot: Row) -> str:
    """File name of the note that a snapshot of a load has been merged."""
    return quote("|".join(map(str, (snapshot["snapshot_id"], snapshot["snapshot_ts"], snapshot["load_id"]))), safe="")


def replay_snapshots(spark: SparkSession, root: str, state: DataFrame, store: ObservationStore,
                     merges_per_version: int | None = None) -> DataFrame:
    """Merge every snapshot of ``store`` into ``state``, one merge per snapshot, oldest first.

    Each merge is stamped with its snapshot's time. Every incident goes through its
    snapshots in turn, so that the state is moved once per stored version and not once per merge. The
    state is written as a new table version after ``merges_per_version`` snapshots (by default after the
    last), each followed by a note for every snapshot it newly includes. A restart
    merges the snapshots without a note, also those that arrived late; merging a
    snapshot again yields the same state, so a crash between a version and its
    notes is harmless.
    """
    tables = TableStore(spark, f"{root}/tables")
    fs = FileSystem(spark, root)
    progress = f"{root}/progress"
    done = set(fs.list_names(progress))
    log = store.read(with_partitions=True)
    snapshots = (log.select("snapshot_id", "snapshot_ts", "snapshot_date", "load_id")
                 .distinct().orderBy("snapshot_ts", "snapshot_id").collect())
    snapshots = [snap for snap in snapshots if note_name(snap) not in done]
    current = tables.read("incident_current", STATE, STATE.fieldNames()) if done else state.select(*STATE.fieldNames())
    together = merges_per_version or max(1, len(snapshots))
    for begin in range(0, len(snapshots), together):
        pending = snapshots[begin:begin + together]
        turns = spark.createDataFrame([(turn, *snap) for turn, snap in enumerate(pending)],
                                      "turn int, snapshot_id string, loaded_at timestamp, snapshot_date date, load_id string")
        # Dates select the snapshots' folders from the store's one listing.
        dates = {snap["snapshot_date"] for snap in pending} - {None}
        batch = log.where(F.col("snapshot_date").isin(dates)).join(F.broadcast(turns), ["snapshot_date", "load_id", "snapshot_id"])
        current = tables.write("incident_current", merge.merge_in_turn(current, batch))
        for snap in pending:
            fs.write_text(f"{progress}/{note_name(snap)}", "")
    if not tables.exists("incident_current"):
        current = tables.write("incident_current", current)
    return current


def snapshot_merge_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Replay daily operation: merge each snapshot in turn, stamped with its own time."""
    configure(spark)
    root = run_folder(spark, "snapshot_merge_sequence")
    t = Tables(spark, folder)
    store = ObservationStore(spark, f"{root}/observations")
    store.append(t.observations)
    return replay_snapshots(spark, root, t.state, store)


def _bucket(col: str = "incident_id"):
    return F.pmod(F.xxhash64(col), F.lit(HISTORY_BUCKETS)).cast("int")


def refresh_history_buckets(spark: SparkSession, path: str, touched_history: DataFrame, touched: DataFrame) -> None:
    """Rewrite only the buckets of ``path`` that hold touched incidents.

    ``path`` is a history table partitioned by ``bucket``. The new content of
    an affected bucket is its untouched incidents' rows plus
    ``touched_history``; it is checkpointed before the bucket is overwritten,
    since it is computed from the folder being replaced.
    """
    work_root(spark)
    affected = [r["bucket"] for r in touched.select(_bucket().alias("bucket")).distinct().collect()]
    if not affected:
        return
    old = spark.read.parquet(path).where(F.col("bucket").isin(affected))
    kept = old.join(touched, "incident_id", "left_anti").select(*H.HISTORY_COLUMNS)
    content = kept.unionByName(touched_history.select(*H.HISTORY_COLUMNS)).withColumn("bucket", _bucket())
    content = content.checkpoint(eager=True)
    (content.hint("rebalance", "bucket").sortWithinPartitions("bucket", "incident_id", "valid_from").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def incident_history_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the history incrementally: recompute only incidents touched by new snapshots.

    The target is the history of observations before INCREMENTAL_CUTOFF, stored
    in incident buckets. The later observations touch some incidents; each is
    recomputed from all of its observations (so late versions can split an
    earlier interval), and only the buckets holding them are rewritten.
    """
    configure(spark)
    path = f"{run_folder(spark, 'incident_history_incremental')}/incident_history"
    before = Warehouse(spark, folder, observations_before=INCREMENTAL_CUTOFF)
    (before.incident_history.withColumn("bucket", _bucket()).hint("rebalance", "bucket")
     .sortWithinPartitions("bucket", "incident_id", "valid_from").write.partitionBy("bucket").parquet(path))
    full = Warehouse(spark, folder)
    cutoff = F.lit(INCREMENTAL_CUTOFF).cast("timestamp")
    touched = full.observations.where(F.col("snapshot_ts") >= cutoff).select("incident_id").distinct()
    refresh_history_buckets(spark, path, full.of_incidents(touched).incident_history, touched)
    return spark.read.parquet(path).select(*H.HISTORY_COLUMNS)


def _one_per_pair(enriched: DataFrame) -> DataFrame:
    """One enriched row per (snapshot_id, incident_id); rows sharing a pair differ only in location_key."""
    cols = [c for c in asof.ENRICHED_COLUMNS if c not in ("snapshot_id", "incident_id")]
    picked = enriched.groupBy("snapshot_id", "incident_id").agg(F.max(F.struct(*cols)).alias("_r"))
    return picked.select("snapshot_id", "incident_id", *[F.col(f"_r.{c}").alias(c) for c in cols]).select(
        *asof.ENRICHED_COLUMNS)


def enriched_snapshot_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the enriched fact for the two days before its latest snapshot, and upsert.

    The target is the enriched fact of observations before INCREMENTAL_CUTOFF,
    partitioned by snapshot date. The lookback bound B is the target's latest
    snapshot time minus two days (no bound for an empty target). Rows from B on
    are recomputed from all observations of their incidents, reduced to one per pair, and only the
    date partitions from B's date on are rewritten: their content becomes the
    target rows without an update plus the updates.
    """
    configure(spark)
    work_root(spark)
    path = f"{run_folder(spark, 'enriched_snapshot_incremental')}/fact_incident_snapshot_enriched"
    target = _one_per_pair(Warehouse(spark, folder, observations_before=INCREMENTAL_CUTOFF).enriched)
    (target.withColumn("snapshot_date", F.to_date("snapshot_ts")).hint("rebalance", "snapshot_date")
     .sortWithinPartitions("snapshot_date", "incident_id").write.partitionBy("snapshot_date").parquet(path))
    bound = lookback_bound(spark.read.parquet(path), "snapshot_ts", LOOKBACK.days)
    recent = Warehouse(spark, folder)
    if bound is not None:
        since = F.col("snapshot_ts") >= F.lit(bound)
        recent = recent.of_incidents(recent.observations.where(since))
        recent.use("fact_incident_snapshot", recent.fact_incident_snapshot.where(since))
    updates = _one_per_pair(recent.enriched)
    updates = updates.withColumn("snapshot_date", F.to_date("snapshot_ts"))
    if bound is None:
        content = updates
    else:
        old = spark.read.parquet(path).where(F.col("snapshot_date") >= F.to_date(F.lit(bound)))
        content = merge.upsert_by_keys(old.select(*asof.ENRICHED_COLUMNS, "snapshot_date"), updates,
                                       ["snapshot_id", "incident_id"])
    content = content.checkpoint(eager=True)
    (content.hint("rebalance", "snapshot_date").sortWithinPartitions("snapshot_date", "incident_id").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path))
    return spark.read.parquet(path).select(*asof.ENRICHED_COLUMNS)
