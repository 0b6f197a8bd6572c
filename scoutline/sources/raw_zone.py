"""Readers for the raw zone, a directory tree of optionally gzipped JSON array files::

    {root}/{league_alias}/esports-data/{leagues,tournaments,teams,players,mapping_data}.json[.gz]
    {root}/{league_alias}/games/{year}/{platform_game_id}.json[.gz]

Logs are listed and read on the executors, each in full by a single task, and their ``path`` is relative to the root.
If a log exists both uncompressed and gzipped, the uncompressed file takes precedence. League, year and game id are
always derived from the path, never from the content.

A large master or mapping file may be split into parts, each an array: ``{name}.v{version}.{part}-of-{parts}.json[.gz]``,
with parts numbered from 1. The highest complete version supersedes the single file.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutline.errors import UnreadableFileError
from scoutline.functions.evaluation import evaluate_once
from scoutline.operators.skew import repartition_for_parallelism
from scoutline.schemas import (
    LOG_KEY,
    MAPPING_KEY,
    MAPPING_RECORD_SCHEMA,
    MASTER_RECORD_SCHEMAS,
)
from scoutline.sources.filesystem import FileSystem, escape_glob
from scoutline.sources.json_arrays import read_array_elements
from scoutline.sources.table import literal_dataframe
from scoutline.sources.tree import Tree

MASTER_FOLDER = "esports-data"
GAMES_FOLDER = "games"
MAPPING_FILE = "mapping_data"

_MASTER_FILE_PATTERN = r"/(\w+)(?:\.v([0-9]+)\.([0-9]+)-of-([0-9]+))?\.json(?:\.gz)?$"
_MAX_FILE_NAME_BYTES = 255
_NAMES_PER_BATCH = 10_000
_TEXT_BYTES_PER_BATCH = 1 << 20


def is_safe_file_name(game_id_col: str) -> Column:
    """Check that a game id is a valid file name. Ids come from the data, so this guards against path traversal."""
    is_valid_length = F.octet_length(game_id_col) <= _MAX_FILE_NAME_BYTES - len(
        ".json.gz"
    )
    return is_valid_length & ~F.col(game_id_col).rlike(r"[/\x00]")


def uncompressed_log_path() -> Column:
    return F.concat_ws(
        "/",
        "league_alias",
        F.lit(GAMES_FOLDER),
        "year",
        F.concat("platform_game_id", F.lit(".json")),
    )


def _decode_path_suffix(uri_col: str, num_segments: int) -> Column:
    """Return the last ``num_segments`` path segments of a URI, percent-decoded."""
    return F.url_decode(
        F.replace(
            F.substring_index(uri_col, "/", -num_segments), F.lit("+"), F.lit("%2B")
        )
    )


def _with_log_key(files: DataFrame) -> DataFrame:
    segments = F.split("path", "/")
    game_id = F.regexp_replace(segments[3], r"\.json(\.gz)?\z", "").alias(
        "platform_game_id"
    )
    return files.select(
        segments[0].alias("league_alias"),
        segments[2].try_cast("int").alias("year"),
        game_id,
        "*",
    )


def _read_files(tree: Tree, paths: list[str]) -> Iterator[tuple[str, bytes | None]]:
    """Yield each file's path and content, falling back to its ``.gz`` version. Corrupt gzip content is ``None``."""
    for requested_path in paths:
        for path in (
            [requested_path]
            if requested_path.endswith(".gz")
            else [requested_path, f"{requested_path}.gz"]
        ):
            try:
                yield path, b"".join(tree.chunks(path))
            except FileNotFoundError:
                continue
            except UnreadableFileError:
                yield path, None
            break


def _to_record_batches(
    contents: Iterator[tuple[str, bytes | None]],
) -> Iterator[pa.RecordBatch]:
    """Group files into small batches, since a worker holds several copies of each and its allocators retain memory."""
    schema = pa.schema({"path": pa.string(), "content": pa.binary()})
    files, batch_bytes = [], 0
    for path, content in contents:
        files.append({"path": path, "content": content})
        batch_bytes += len(content or b"")
        if batch_bytes >= _TEXT_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(files, schema)
            files, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(files, schema)


@dataclass(frozen=True)
class RawZone:
    """Reader for a raw zone, filtered to the given leagues and years; ``None`` means all."""

    spark: SparkSession
    root: str
    leagues: Sequence[str] | None = None
    years: Sequence[int] | None = None

    def master_records(self, entity: str) -> DataFrame:
        """Read the leagues, tournaments, teams or players from every league folder, with their ``file_pos``."""
        return self.master_data(entity)[entity]

    def master_data(self, *entities: str) -> dict[str, DataFrame]:
        """Read the ``master_records`` of several entities in a single scan."""
        records = self._records(
            {entity: MASTER_RECORD_SCHEMAS[entity] for entity in entities}
        )
        return {
            entity: df.select("record.*", "league_alias", "file_pos")
            for entity, df in records.items()
        }

    def mapping_records(self) -> DataFrame:
        """Read all records from each league's mapping file, without validation."""
        return self._records({MAPPING_FILE: MAPPING_RECORD_SCHEMA})[
            MAPPING_FILE
        ].select(
            F.col("record.platformGameId").alias("platform_game_id"),
            F.col("record.esportsGameId").alias("esports_game_id"),
            F.col("record.tournamentId").alias("tournament_id"),
            F.col("record.teamMapping").alias("team_mapping"),
            F.col("record.participantMapping").alias("participant_mapping"),
            "league_alias",
            "file_pos",
        )

    def master_files(self, *names: str) -> dict[tuple[str, str], list[str]]:
        """Map each (league, name) to its single file path or to the part paths of its latest complete version.

        Raises ``ValueError`` if no version is complete, since continuing would silently drop records.
        """
        versions_by_file = defaultdict(lambda: defaultdict(dict))
        for path in self._glob(
            f"{_glob_alternation(self.leagues)}/{MASTER_FOLDER}/{_glob_alternation(names)}.*"
        ):
            if match := re.search(_MASTER_FILE_PATTERN, path):
                version, part, num_parts = (
                    map(int, match.groups()[1:]) if match[2] else (-1, 1, 1)
                )
                # Paths are sorted, so an uncompressed file takes precedence over its gzipped copy.
                versions_by_file[path.split("/")[0], match[1]][
                    version, num_parts
                ].setdefault(part, path)
        files = {}
        for (league, name), versions in versions_by_file.items():
            complete_versions = [
                key
                for key, paths in versions.items()
                if all(part + 1 in paths for part in range(key[1]))
            ]
            if not complete_versions:
                raise ValueError(
                    f"Parts of {self.root}/{league}/{MASTER_FOLDER}/{name} are missing"
                )
            version, num_parts = max(complete_versions)
            files[league, name] = [
                versions[version, num_parts][part + 1] for part in range(num_parts)
            ]
        return files

    def league_folders(self) -> list[str]:
        """List the leagues that have master data."""
        return [
            folder.split("/")[0]
            for folder in self._glob(
                f"{_glob_alternation(self.leagues)}/{MASTER_FOLDER}"
            )
        ]

    def seasons(self) -> list[tuple[str, int]]:
        """List the league and year of every log folder."""
        folders = (folder.split("/") for folder in self._glob(self._season_pattern))
        return [
            (league, int(year))
            for league, _, year in folders
            if year.removeprefix("-").isdecimal()
        ]

    def log_files(self) -> DataFrame:
        """List the log key, ``path`` and ``size_bytes`` of every log file, using one task per season."""
        tree = Tree.at(self.spark, self.root)
        folders = [f"{league}/{GAMES_FOLDER}/{year}" for league, year in self.seasons()]

        def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for folder in (folders[index] for batch in batches for index in batch.id):
                files = ((f"{folder}/{name}", size) for name, size in tree.list(folder))
                while file_batch := list(islice(files, _NAMES_PER_BATCH)):
                    yield pd.DataFrame(file_batch, columns=["path", "size_bytes"])

        folder_indices = self.spark.range(
            len(folders), numPartitions=max(len(folders), 1)
        )
        files = folder_indices.mapInPandas(
            list_folders, "path string, size_bytes bigint"
        )
        return _with_log_key(
            files.where(F.col("path").rlike(r"/[^/._][^/]*\.json(\.gz)?\z"))
        )

    def log_listing(self) -> DataFrame:
        """Return one row per log, with its key and ``path``."""
        return self.log_files().groupBy(LOG_KEY).agg(F.min("path").alias("path"))

    def possible_logs(self, games: DataFrame) -> DataFrame:
        """Build each game's candidate log key and ``path`` for every season of its league, without listing log files."""
        seasons = F.broadcast(
            literal_dataframe(
                self.spark, self.seasons(), "league_alias string, year int"
            )
        )
        logs = (
            games.where(is_safe_file_name("platform_game_id"))
            .select(MAPPING_KEY)
            .join(seasons, "league_alias")
        )
        return logs.select(*LOG_KEY, uncompressed_log_path().alias("path"))

    def log_texts(self, logs: DataFrame | None = None) -> DataFrame:
        """Return the log key, ``path`` and decompressed ``file_text`` of all logs, or of those in ``logs`` that exist.

        The text is null for a corrupt gzip file. Any other read error fails the task, which Spark retries.
        """
        tree = Tree.at(self.spark, self.root)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _to_record_batches(
                    _read_files(tree, batch["path"].to_pylist())
                )

        paths = repartition_for_parallelism(
            (self.log_listing() if logs is None else logs).select("path"), "path"
        )
        files = paths.mapInArrow(read_partition, "path string, content binary")
        return _with_log_key(files.selectExpr("path", "string(content) AS file_text"))

    def stream_log_paths(self, files_per_batch: int) -> DataFrame:
        """Stream the log key and ``path`` of new non-empty files, regardless of file age and without opening them."""
        options = {
            "pathGlobFilter": "*.{json,json.gz}",
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
            # Hadoop's checksummed local file system fails on file names with a colon, which game ids contain.
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": True,
        }
        reader = self.spark.readStream.format("binaryFile").options(**options)
        reader = reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files = reader.load(f"{escape_glob(self.root)}/{self._season_pattern}")
        return _with_log_key(
            files.select(_decode_path_suffix("_metadata.file_path", 4).alias("path"))
        ).dropna(subset="year")

    @property
    def _season_pattern(self) -> str:
        return f"{_glob_alternation(self.leagues)}/{GAMES_FOLDER}/{_glob_alternation(self.years)}"

    def _glob(self, pattern: str) -> list[str]:
        fs = FileSystem(self.spark, self.root)
        if not fs.exists(self.root):
            raise FileNotFoundError(f"No raw zone at {self.root}")
        return fs.glob(self.root, pattern)

    def _records(self, schemas: dict[str, str]) -> dict[str, DataFrame]:
        """Return a DataFrame per file name, with one ``record`` per array element of each league's file.

        Elements are parsed individually, so a type mismatch in one record does not affect the others.
        """
        files = self.master_files(*schemas).values()
        elements = read_array_elements(
            self.spark, [f"{self.root}/{path}" for paths in files for path in paths]
        )
        league = F.substring_index(_decode_path_suffix("path", 3), "/", 1)
        file_name = F.regexp_extract("path", _MASTER_FILE_PATTERN, 1)
        elements = elements.withColumns({"league_alias": league, "name": file_name})
        if any(len(paths) > 1 for paths in files):
            elements = _with_global_file_pos(elements)
        return {
            name: elements.where(F.col("name") == name).select(
                "league_alias",
                "file_pos",
                evaluate_once(F.from_json("element", schema)).alias("record"),
            )
            for name, schema in schemas.items()
        }


def _with_global_file_pos(elements: DataFrame) -> DataFrame:
    """Offset ``file_pos`` so that it is contiguous across part files, as it would be in a single file."""
    part = F.regexp_extract("path", _MASTER_FILE_PATTERN, 3).try_cast("bigint")
    running_count = F.sum("count").over(
        Window.partitionBy("league_alias", "name").orderBy(part)
    )
    part_counts = elements.groupBy("league_alias", "name", "path").count()
    part_offsets = part_counts.select(
        "path", (running_count - F.col("count")).alias("start")
    )
    return elements.join(F.broadcast(part_offsets), "path").withColumn(
        "file_pos", F.col("start") + F.col("file_pos")
    )


def _glob_alternation(names: Sequence[str | int] | None) -> str:
    if names is None:
        return "*"
    return (
        "{"
        + ",".join(escape_glob(str(name)).replace(",", r"\,") for name in names)
        + "}"
    )
