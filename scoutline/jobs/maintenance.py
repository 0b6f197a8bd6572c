"""Compaction, incremental load and repair jobs for the stats table. All are safe to rerun after a crash."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from scoutline.errors import RowMismatchError
from scoutline.functions.aggregates import sum_columns
from scoutline.operators.quality import accepted_stats, is_accepted
from scoutline.operators.skew import skew_join
from scoutline.operators.stats_checks import count_duplicates
from scoutline.schemas import (
    GAME_KEY,
    LOG_KEY,
    MEASURES,
    ROWS_PER_GAME,
    SEASON_KEY,
    STATS_COLUMNS,
)
from scoutline.session import run_together
from scoutline.sources.scratch import materialize, temporarily_stored
from scoutline.sources.table import Partition, Table, in_partitions, literal_dataframe


def _collect_season_file_stats(table: Table) -> dict[tuple, Row]:
    """Collect each season's data file count (``files``) and an order-independent ``digest`` of its rows."""
    checksum = F.sum(F.xxhash64(*table.columns).cast("decimal(38, 0)")).alias(
        "checksum"
    )
    file_stats_df = (
        table.read()
        .groupBy(*SEASON_KEY, "_metadata.file_path")
        .agg(F.count("*").alias("rows"), checksum)
    )
    digest = F.struct(*sum_columns("rows", "checksum")).alias("digest")
    season_stats_df = file_stats_df.groupBy(SEASON_KEY).agg(
        F.count("*").alias("files"), digest
    )
    return {row[: len(SEASON_KEY)]: row for row in season_stats_df.collect()}


def compact(staging: Table, serving: Table) -> DataFrame:
    """Overwrite ``serving`` with ``staging`` compacted into a few evenly sized files, and return totals per season.

    The new files are validated before they replace the old ones. The rows in ``staging`` are not modified, so an
    interrupted run can be retried.
    """
    if staging.overlaps(serving):
        raise ValueError(
            f"The serving table {serving.path} must lie apart from the staging table {staging.path}"
        )
    staging.recover()
    file_counts = []

    def validate_compaction(compacted: Table) -> None:
        before, after = run_together(
            staging.spark,
            *(
                partial(_collect_season_file_stats, table)
                for table in (staging, compacted)
            ),
        )
        expected, actual = (
            {(season, row.digest) for season, row in stats.items()}
            for stats in (before, after)
        )
        if expected != actual:
            raise RowMismatchError(
                f"Rows were lost or added in {list({season for season, _ in expected ^ actual})}"
            )
        file_counts.extend(
            (*season, before[season].files, after[season].files) for season in before
        )

    write_fn = serving.replace_all if serving.exists() else serving.create
    write_fn(staging.read(), validate_compaction)
    schema = "league_alias string, year int, files_before bigint, files_after bigint"
    file_counts_df = literal_dataframe(staging.spark, file_counts, schema)
    totals_df = (
        serving.read()
        .groupBy(SEASON_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("esports_game_id").alias("games"),
            F.count_distinct("player_id").alias("players"),
            *sum_columns(*MEASURES),
        )
    )
    return totals_df.join(file_counts_df, SEASON_KEY)


def _with_stored_row_counts(
    games_df: DataFrame, table: Table, partitions: list[Partition]
) -> DataFrame:
    """Add ``table_rows``, each game's current row count in the given season partitions of the table."""
    counts_df = (
        table.read_or_empty()
        .filter(in_partitions(partitions))
        .groupBy(GAME_KEY)
        .agg(F.count("*").alias("table_rows"))
    )
    return skew_join(games_df, counts_df, GAME_KEY, "left").fillna({"table_rows": 0})


def _was_stored() -> Column:
    return F.col("table_rows") > 0


def upsert_games(table: Table, updates_df: DataFrame) -> DataFrame:
    """Upsert whole games from ``updates_df``, rewriting only the files that contain them.

    Returns the updated table with each row's ``origin``: ``replaced``, ``inserted`` or ``kept``.
    ``updates_df`` is evaluated several times, so it should come from a ``CheckedLogs`` or a table.
    """
    table.recover()
    games_df = _with_stored_row_counts(
        updates_df.select(GAME_KEY).distinct(), table, table.partitions_of(updates_df)
    )
    origin = F.when(_was_stored(), "replaced").otherwise("inserted").alias("origin")
    origins_df = materialize(games_df.select(*GAME_KEY, origin), "origins")
    table.upsert(updates_df, GAME_KEY)
    labelled_df = skew_join(table.read_or_empty(), origins_df, GAME_KEY, "left")
    return labelled_df.fillna({"origin": "kept"}).select(*STATS_COLUMNS, "origin")


def get_stored_games(table: Table) -> DataFrame:
    """Return the distinct game keys in the table, which a resumed load can skip."""
    table.recover()
    return table.read_or_empty().select(GAME_KEY).distinct()


def resume_load(table: Table, logs_df: DataFrame) -> DataFrame:
    """Append accepted logs for games not yet in the table, leaving existing rows unchanged.

    Each game is written to a single file, so an interrupted run cannot leave a partial game that the next run
    would treat as complete. Returns each log's ``action`` (present, appended or rejected) and its game's row count
    after the load. ``logs_df`` comes from a ``CheckedLogs``, ideally built with the result of ``get_stored_games``.
    """
    table.recover()
    action = (
        F.when(_was_stored(), "present")
        .when(is_accepted(), "appended")
        .otherwise("rejected")
    )
    partitions = table.partitions_of(logs_df)
    plan_df = (
        _with_stored_row_counts(logs_df, table, partitions)
        .withColumn("action", action)
        .drop("table_rows")
    )
    plan_df = materialize(plan_df, "resume")
    table.append(
        accepted_stats(plan_df.filter("action = 'appended'")),
        keep_together=["esports_game_id"],
    )
    return _with_stored_row_counts(plan_df, table, partitions).select(
        *LOG_KEY, "esports_game_id", "action", "table_rows"
    )


def repair(table: Table, quarantine: Table) -> DataFrame:
    """Deduplicate rows, move partially written games to ``quarantine`` and return the repaired table.

    A game is partial if its distinct row count is not a multiple of ``ROWS_PER_GAME``. Unaffected files are not
    rewritten. The quarantine table is written first, so a crash can delay a row's removal but cannot lose it.
    """
    table.recover()
    game_checks_df = (
        count_duplicates(table.read())
        .groupBy(GAME_KEY)
        .agg(
            (F.count("*") % ROWS_PER_GAME != 0).alias("torn"),
            (F.max("copies") > 1).alias("repeated"),
        )
    )
    with temporarily_stored(
        game_checks_df.filter("torn OR repeated"), "games"
    ) as invalid_games_df:
        partial_games_df = invalid_games_df.filter("torn").select(GAME_KEY)

        def quarantine_and_deduplicate(df: DataFrame) -> DataFrame:
            quarantine.insert_missing(
                skew_join(df, partial_games_df, GAME_KEY, "left_semi")
            )
            return skew_join(df, partial_games_df, GAME_KEY, "left_anti").distinct()

        table.rewrite(invalid_games_df, GAME_KEY, quarantine_and_deduplicate)
    return table.read()
