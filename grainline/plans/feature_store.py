"""Offline feature store holding the latest records by feature set, version and UTC day.

A store directory contains one ``feature_set=<name>/set_version=<version>`` table per version, partitioned by
``window_day``, the same layout under ``quarantine``, and the ``ledger`` and ``rejected_versions`` tables.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainline.features import STORE_FEATURES, STORE_PROFILE
from grainline.functions.numbers import all_not_null
from grainline.functions.times import as_utc, utc_day, utc_now
from grainline.functions.vectors import quoted, assemble_vector, expand_feature_vector
from grainline.operators.declarations import (
    FEATURE_SET_KEY,
    FeatureSetDeclaration,
    FeatureSet,
    collect_feature_sets,
    explode_feature_sets,
)
from grainline.operators.deliveries import scan_images
from grainline.operators.joins import filter_new_keys, top_row_per_key, numbered
from grainline.operators.partitioning import (
    cached,
    collect_at_most,
    repartition_for_write,
)
from grainline.operators.profiles import (
    to_store_features,
    measured_files,
    get_rejected_files,
    usable,
)
from grainline.operators.records import RECORD_KEY, deduplicate_records, drop_null_keys
from grainline.sources import files
from grainline.sources.image_folders import open_image_files
from grainline.sources.tables import require_columns, create_local_df
from grainline.sources.versioned import VersionedTable, open_table

logger = logging.getLogger(__name__)

NO_STATUS = "None"
INCOMPLETE = "Incomplete"
COMPLETE = "Complete"
DUE_STATUSES = (NO_STATUS, INCOMPLETE)
# The default backfill window starts here and ends SOURCE_DELAY before the run, to allow for late-arriving records.
HISTORY_START = datetime(2000, 1, 1, tzinfo=UTC)
SOURCE_DELAY = timedelta(hours=1)
LEDGER_SCHEMA = (
    "entry_id bigint, feature_set string, set_version string, window_day date, data_status string, "
    "recorded_at timestamp"
)


@dataclass(frozen=True)
class TimeWindow:
    """A time interval from ``start`` (inclusive) to ``end`` (exclusive). Naive datetimes are treated as UTC."""

    start: datetime
    end: datetime

    @classmethod
    def settled_at(cls, run_time: datetime) -> TimeWindow:
        return cls(HISTORY_START, run_time - SOURCE_DELAY)

    def holds(self, column: str) -> Column:
        return (F.col(column) >= as_utc(self.start)) & (
            F.col(column) < as_utc(self.end)
        )

    def days(self) -> list[date]:
        """Return the UTC days that overlap the window."""
        first_day = as_utc(self.start).date()
        last_day = (as_utc(self.end) - timedelta.resolution).date()
        return [
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        ]

    def covers(self, day: date) -> bool:
        midnight = datetime.combine(day, time(), UTC)
        return as_utc(self.start) <= midnight and midnight + timedelta(1) <= as_utc(
            self.end
        )


def _version_partition_path(feature_set: str, version: str) -> str:
    return f"feature_set={quote(feature_set, safe='')}/set_version={quote(version, safe='')}"


def open_version_table(
    spark: SparkSession, store: str, feature_set: str, version: str
) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{store}/{_version_partition_path(feature_set, version)}",
        partition_by="window_day",
    )


def open_quarantine_table(
    spark: SparkSession, store: str, feature_set: str, version: str
) -> VersionedTable:
    return VersionedTable(
        spark, f"{store}/quarantine/{_version_partition_path(feature_set, version)}"
    )


def declare_image_source(
    source: DataFrame | str, feature_set: str, version: str, features: Sequence[str]
) -> FeatureSetDeclaration:
    """Build the feature set declaration for a source keyed by ``image_id`` and ``event_ts``."""
    return FeatureSetDeclaration(
        feature_set, version, source, ["image_id"], "event_ts", features, "record_id"
    )


def quarantine_null_keys(
    source: DataFrame, declaration: FeatureSetDeclaration, store: str
) -> None:
    """Quarantine records with a null key or timestamp, adding a ``reason`` and deduplicating by record ID."""
    record_id = declaration.record_id or source.columns[0]
    invalid_df = source.filter(~all_not_null(*declaration.keys, declaration.time))
    deduplicated_df = (
        invalid_df.groupBy(record_id)
        .agg(F.first(F.struct("*")).alias("record"))
        .select("record.*")
    )
    deduplicated_df = deduplicated_df.withColumn(
        "reason",
        F.when(all_not_null(*declaration.keys), "null_time").otherwise("null_key"),
    )
    table = open_quarantine_table(
        source.sparkSession, store, declaration.name, declaration.version
    )
    table.append(
        filter_new_keys(deduplicated_df, table.read(), record_id)
        if table.exists()
        else deduplicated_df
    )


def to_store_rows(source: DataFrame, features: Sequence[str]) -> DataFrame:
    """Project records with non-null keys to the store schema. Superseded and duplicate records are not removed."""
    columns = list(dict.fromkeys([*RECORD_KEY, "record_id", *features]))
    require_columns(source, columns, "the feature source")
    return (
        drop_null_keys(source)
        .selectExpr(*map(quoted, columns))
        .withColumn("window_day", utc_day("event_ts"))
    )


def extract_records(
    spark: SparkSession, source: DataFrame | str, output_path: str
) -> DataFrame:
    """Append features of delivered images to the ``records`` table (the backfill source) and return its contents.

    Each file yields 112 features, effective from its ``modified_at``. Among files with the same ID and timestamp,
    the greatest path is kept. Only new or changed records are appended, with IDs above all existing ones, so a changed
    file supersedes its earlier record and reruns are idempotent. Unusable files go to the ``quarantine`` table.
    """
    table = VersionedTable(spark, f"{output_path}/records")
    images = scan_images(open_image_files(spark, source))
    timestamped_images = images.select(
        "file_path", "image_id", F.col("modified_at").alias("event_ts"), "file_bytes"
    )
    with measured_files(timestamped_images, "file_path", STORE_PROFILE) as measurements:
        VersionedTable(spark, f"{output_path}/quarantine").replace(
            get_rejected_files(measurements)
        )
        deduplicated_df = top_row_per_key(
            to_store_features(usable(measurements)), RECORD_KEY, ["file_path"]
        )
        new_df, max_record_id = (
            deduplicated_df.select(*RECORD_KEY, F.col("features").cast("array<float>")),
            0,
        )
        if table.exists():
            existing_df = table.read().select(
                *RECORD_KEY,
                "record_id",
                F.xxhash64(assemble_vector(STORE_FEATURES)).alias("hash"),
            )
            max_record_id = existing_df.agg(F.max("record_id")).first()[0] or 0
            new_df = new_df.withColumn("hash", F.xxhash64("features"))
            new_df = new_df.join(
                deduplicate_records(existing_df), [*RECORD_KEY, "hash"], "left_anti"
            )
        arrived_at = F.lit(utc_now()).alias("arrived_at")
        records = numbered(new_df, "record_id", max_record_id + 1).select(
            "record_id", *RECORD_KEY, arrived_at, "features"
        )
    table.append(expand_feature_vector(records, STORE_FEATURES))
    return table.read()


def get_latest_day_statuses(ledger: DataFrame) -> DataFrame:
    """Return the latest ``data_status`` for each feature set, version and day."""
    return ledger.groupBy(*FEATURE_SET_KEY, "window_day").agg(
        F.max_by("data_status", "entry_id").alias("data_status")
    )


def plan_backfill(
    source: DataFrame,
    ledger: DataFrame,
    specs: DataFrame,
    window: TimeWindow,
    statuses: Collection[str] = DUE_STATUSES,
) -> DataFrame:
    """Return the status, ``due`` flag, and record and image counts for each declared version and day with records."""
    record_keys = (
        drop_null_keys(source)
        .filter(window.holds("event_ts"))
        .select(*RECORD_KEY)
        .distinct()
    )
    daily_counts = record_keys.groupBy(utc_day("event_ts").alias("window_day")).agg(
        F.count("*").alias("num_records"),
        F.count_distinct("image_id").alias("num_images"),
    )
    return (
        daily_counts.select("*", explode_feature_sets(collect_feature_sets(specs)))
        .join(get_latest_day_statuses(ledger), [*FEATURE_SET_KEY, "window_day"], "left")
        .fillna(NO_STATUS, "data_status")
        .withColumn("due", F.col("data_status").isin(*statuses))
        .select(
            *FEATURE_SET_KEY,
            "window_day",
            "data_status",
            "due",
            "num_records",
            "num_images",
        )
    )


def backfill(
    spark: SparkSession,
    source: DataFrame | str,
    store: str,
    feature_set: str,
    version: str,
    window: TimeWindow | None = None,
    statuses: Collection[str] = DUE_STATUSES,
    features: Sequence[str] = STORE_FEATURES,
    initial_ledger: DataFrame | None = None,
) -> VersionedTable:
    """Run ``backfill_feature_set`` on a source of image records."""
    declaration = declare_image_source(source, feature_set, version, features)
    return backfill_feature_set(
        spark, declaration, store, window, statuses, initial_ledger
    )


def backfill_feature_set(
    spark: SparkSession,
    declaration: FeatureSetDeclaration,
    store: str,
    window: TimeWindow | None = None,
    statuses: Collection[str] = DUE_STATUSES,
    initial_ledger: DataFrame | None = None,
) -> VersionedTable:
    """Backfill the daily partitions in the window whose status is in ``statuses``, leaving all others untouched.

    The ledger is updated only after the data is committed: fully covered days are marked Complete, even if
    empty, and partially covered days are marked Incomplete. ``initial_ledger`` is used if the store has no
    ledger yet. Returns the version's table, which keeps the declared column names.
    """
    source = open_table(spark, declaration.source)
    name = declaration.name
    version = declaration.version
    if errors := declaration.problems(source):
        raise ValueError(
            f"the source can't feed {name} version {version}: {'; '.join(errors)}"
        )
    window = window or TimeWindow.settled_at(utc_now())
    table = open_version_table(spark, store, name, version)
    ledger_table = VersionedTable(spark, f"{store}/ledger")
    ledger = ledger_table.read_or(
        create_local_df(spark, [], LEDGER_SCHEMA)
        if initial_ledger is None
        else initial_ledger
    )
    due_days = _get_due_days(ledger, name, version, window, statuses)
    partial_days = [day for day in due_days if not window.covers(day)]

    key_columns = [*declaration.keys, declaration.time]
    record_id = declaration.record_id or source.columns[0]
    due_records = source.filter(
        all_not_null(*key_columns)
        & window.holds(declaration.time)
        & _day_range_predicate(declaration.time, due_days)
    )
    due_records = due_records.selectExpr(
        *map(quoted, dict.fromkeys([*key_columns, record_id, *declaration.features]))
    )
    output_df = top_row_per_key(
        due_records.withColumn("window_day", utc_day(declaration.time)),
        key_columns,
        [record_id],
    )
    if table.exists():
        output_df = output_df.unionByName(
            table.read(partial_days).filter(~window.holds(declaration.time))
        )
    quarantine_null_keys(source, declaration, store)
    table.replace_partitions(
        repartition_for_write(output_df, "window_day", record_id), due_days
    )

    max_entry_id = ledger.agg(F.max("entry_id")).first()[0] or 0
    now = utc_now()
    entries = [
        (
            entry_id,
            name,
            version,
            day,
            INCOMPLETE if day in partial_days else COMPLETE,
            now,
        )
        for entry_id, day in enumerate(due_days, max_entry_id + 1)
    ]
    ledger_table.replace(
        ledger.unionByName(create_local_df(spark, entries, LEDGER_SCHEMA)).coalesce(1)
    )
    logger.info("backfilled %d days of %s version %s", len(due_days), name, version)
    return table


def _reject_invalid_versions[Version: (FeatureSetDeclaration, FeatureSet)](
    spark: SparkSession,
    store: str,
    validation_results: Sequence[tuple[Version, list[str]]],
) -> list[Version]:
    """Overwrite ``rejected_versions`` with the invalid versions and their errors, and return the valid versions."""
    rejections = [
        (spec.name, spec.version, "; ".join(errors))
        for spec, errors in validation_results
        if errors
    ]
    for rejection in rejections:
        logger.warning("the source can't feed %s version %s: %s", *rejection)
    rejected_df = create_local_df(
        spark, rejections, "feature_set string, set_version string, reason string"
    )
    VersionedTable(spark, f"{store}/rejected_versions").replace(rejected_df)
    return [spec for spec, errors in validation_results if not errors]


def backfill_all(
    spark: SparkSession,
    declarations: Sequence[FeatureSetDeclaration | str],
    store: str,
    window: TimeWindow | None = None,
) -> list[FeatureSetDeclaration]:
    """Validate declarations, given as objects or JSON file paths, then backfill and return the valid ones."""
    specs = [
        (
            FeatureSetDeclaration(**files.read_json(spark, item))
            if isinstance(item, str)
            else item
        )
        for item in declarations
    ]
    valid_specs = _reject_invalid_versions(
        spark,
        store,
        [(spec, spec.problems(open_table(spark, spec.source))) for spec in specs],
    )
    for spec in valid_specs:
        backfill_feature_set(spark, spec, store, window)
    return valid_specs


def _get_due_days(
    ledger: DataFrame,
    feature_set: str,
    version: str,
    window: TimeWindow,
    statuses: Collection[str],
) -> list[date]:
    if not (days := window.days()):
        return []
    matches_version = (F.col("feature_set") == feature_set) & (
        F.col("set_version") == version
    )
    latest_statuses = get_latest_day_statuses(
        ledger.filter(matches_version & F.col("window_day").between(days[0], days[-1]))
    )
    status_by_day = dict(
        collect_at_most(
            latest_statuses.select("window_day", "data_status"), len(days), "days"
        )
    )
    return [day for day in days if status_by_day.get(day, NO_STATUS) in statuses]


def _day_range_predicate(column: str, days: Sequence[date]) -> Column:
    """Build a filter for timestamps on the given days, using ranges to allow Parquet predicate pushdown."""
    day_set = set(days)
    range_starts = [day for day in days if day - timedelta(1) not in day_set]
    range_ends = [
        day + timedelta(1) for day in days if day + timedelta(1) not in day_set
    ]
    predicates = [
        f"{quoted(column)} >= TIMESTAMP '{start} 00:00:00Z' AND {quoted(column)} < TIMESTAMP '{end} 00:00:00Z'"
        for start, end in zip(range_starts, range_ends)
    ]
    return F.expr(" OR ".join(predicates) or "false")


def materialize_versions(
    spark: SparkSession, source: DataFrame | str, specs: DataFrame | str, store: str
) -> list[FeatureSet]:
    """Write the latest records for each declared version that is compatible with the source, and return those versions.

    Incompatible versions are written to ``rejected_versions`` with the reason. Undeclared versions are left untouched.
    """
    source = open_table(spark, source)
    valid_specs = _reject_invalid_versions(
        spark,
        store,
        [
            (spec, spec.problems(source))
            for spec in collect_feature_sets(open_table(spark, specs))
        ],
    )
    latest_records = deduplicate_records(
        to_store_rows(source, [name for spec in valid_specs for name in spec.features])
    )
    with cached(
        repartition_for_write(latest_records, "window_day", "record_id")
    ) as cached_df:
        for spec in valid_specs:
            version_columns = dict.fromkeys(
                [*RECORD_KEY, "record_id", *spec.features, "window_day"]
            )
            open_version_table(spark, store, spec.name, spec.version).replace(
                cached_df.selectExpr(*map(quoted, version_columns))
            )
    return valid_specs


def stored_days(
    spark: SparkSession, store: str, versions: Sequence[FeatureSet]
) -> DataFrame:
    """Count records, features and missing (null or NaN) values for each stored version and day."""
    schema = "feature_set string, set_version string, window_day date, num_features int, gaps int"
    dfs = [create_local_df(spark, [], schema)]
    for spec in versions:
        version_df = open_version_table(spark, store, spec.name, spec.version).read()
        metric_columns = F.lit(len(spec.features)), spec.gap_count()
        dfs.append(
            version_df.select(
                F.lit(spec.name), F.lit(spec.version), "window_day", *metric_columns
            )
        )
    return (
        reduce(DataFrame.union, dfs)
        .groupBy(*FEATURE_SET_KEY, "window_day")
        .agg(
            F.count("*").alias("num_records"),
            F.max("num_features").alias("num_features"),
            F.sum("gaps").alias("num_gaps"),
        )
    )
