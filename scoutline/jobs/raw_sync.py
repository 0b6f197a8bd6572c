"""Copy and decompress upstream files into the raw zone.

File paths are derived from the mappings, so log directories are never listed and all of the work is distributed
across the executors.
"""

from collections.abc import Iterator, Sequence
from typing import Literal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.errors import UnreadableFileError
from scoutline.operators.skew import repartition_for_parallelism
from scoutline.schemas import LOG_KEY, MAPPING_KEY, MASTER_RECORD_SCHEMAS
from scoutline.sources.raw_zone import (
    MAPPING_FILE,
    MASTER_FOLDER,
    RawZone,
    is_safe_file_name,
    uncompressed_log_path,
)
from scoutline.sources.scratch import materialize
from scoutline.sources.tree import Tree


def _sync_files(
    requested_files: DataFrame,
    source_root: str,
    target_root: str,
    if_exists: Literal["skip", "verify", "refresh"],
) -> DataFrame:
    """Sync each requested ``target_path`` from source to target, dropping rows whose file cannot be found.

    The copy plan is materialized before any copying starts, so a retried task still reports a file as
    copied even if its first attempt already wrote that file.
    """
    spark = requested_files.sparkSession
    source = Tree.at(spark, source_root)
    target = Tree.at(spark, target_root)
    input_schema = requested_files.schema.toDDL()

    def resolve_source_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            if if_exists != "refresh":
                in_target = target.has(files.target_path)
                yield files[in_target].assign(source_path=None)
                files = files[~in_target]
            for suffix in ("", ".gz"):
                source_paths = files.target_path + suffix
                in_source = source.has(source_paths)
                yield files.assign(source_path=source_paths)[in_source]
                files = files[~in_source]

    def copy_file(
        target_path: str, source_path: str | None
    ) -> tuple[str, int | None, str | None]:
        if source_path is None:
            return "skipped", *(
                target.fingerprint(target_path)
                if if_exists == "verify"
                else (None, None)
            )
        try:
            target.write(target_path, source.chunks(source_path))
        except UnreadableFileError:
            return "failed", None, None
        return "copied", *target.fingerprint(target_path)

    def copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            results = list(map(copy_file, files.target_path, files.pop("source_path")))
            yield files.join(
                pd.DataFrame(results, files.index, ["action", "size_bytes", "md5_hex"])
            )

    plan = repartition_for_parallelism(requested_files, "target_path").mapInPandas(
        resolve_source_paths, f"{input_schema}, source_path string"
    )
    planned_files = repartition_for_parallelism(
        materialize(plan, "plan"), "target_path"
    )
    return materialize(
        planned_files.mapInPandas(
            copy_batches,
            f"{input_schema}, action string, size_bytes bigint, md5_hex string",
        ),
        "sync",
    )


def sync_logs(
    logs: DataFrame, source_root: str, target_root: str, verify: bool = False
) -> DataFrame:
    """Copy the given logs if missing from the target. Each log found gets an ``action``, as in ``sync_game_files``."""
    requested_files = logs.where(is_safe_file_name("platform_game_id")).select(
        *LOG_KEY, uncompressed_log_path().alias("target_path")
    )
    return _sync_files(
        requested_files, source_root, target_root, "verify" if verify else "skip"
    )


def sync_game_files(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    leagues: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    verify: bool = True,
) -> DataFrame:
    """Copy the logs referenced by any upstream mapping record, valid or not, and return a sync report.

    A file is ``copied``, or ``skipped`` if it already exists in the target. Both include the size and MD5 of the
    target file, but skipped files are only read when ``verify`` is set. A game with no file in any selected
    year is reported once as ``missing``. A corrupt upstream archive is reported as ``failed`` and leaves
    no partial output, so the next run retries it.
    """
    upstream = RawZone(spark, source_root, leagues, years)
    mapping_keys = upstream.mapping_records().select(MAPPING_KEY).dropna().distinct()
    available_years = F.lit(sorted({year for _, year in upstream.seasons()})).cast(
        "array<int>"
    )
    sync_results = sync_logs(
        mapping_keys.withColumn("year", F.explode(available_years)),
        source_root,
        target_root,
        verify,
    )
    report = mapping_keys.join(sync_results, MAPPING_KEY, "left").fillna(
        {"action": "missing"}
    )
    return report.select(*LOG_KEY, "action", "target_path", "size_bytes", "md5_hex")


def sync_master_files(
    spark: SparkSession,
    source_root: str,
    target_root: str,
    leagues: Sequence[str] | None = None,
) -> DataFrame:
    """Copy each league's master and mapping files. Unlike logs they are mutable, so they are always copied."""
    upstream = RawZone(spark, source_root, leagues)
    file_names = [*MASTER_RECORD_SCHEMAS, MAPPING_FILE]
    source_files = upstream.master_files(*file_names)
    target_paths = [
        path.removesuffix(".gz")
        for league in upstream.league_folders()
        for name in file_names
        for path in source_files.get(
            (league, name), [f"{league}/{MASTER_FOLDER}/{name}.json"]
        )
    ]
    requested_files = spark.range(1).select(
        F.explode(F.lit(target_paths).cast("array<string>")).alias("target_path")
    )
    report = requested_files.join(
        _sync_files(requested_files, source_root, target_root, "refresh"),
        "target_path",
        "left",
    )
    return report.fillna({"action": "missing"}).select(
        "target_path", "action", "size_bytes", "md5_hex"
    )
