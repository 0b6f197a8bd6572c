"""A file-based table whose writes can be retried after a crash.

Data is stored as plain partitioned files that any Spark reader can open. Plain files are not transactional,
so each write is fully staged in a hidden directory inside the table and then committed by moving its files.
Replaced files are moved to the hidden ``_retired`` directory, which is never read and which the table's owner may
purge at any time. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoutline.operators.skew import filter_by_keys, skew_join
from scoutline.sources.filesystem import FileSystem, ManagedFolder, escape_glob

ROWS_PER_FILE = 5_000_000
# Formats with native atomic commits, which need no staging.
TRANSACTIONAL_FORMATS = {"delta"}

Partition = dict[str, str | int]


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from any plan."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from a plan literal, avoiding the Python task that ``createDataFrame`` needs."""
    names = StructType.fromDDL(schema).names
    literal = F.from_json(
        F.lit(json.dumps([dict(zip(names, row)) for row in rows])),
        f"array<struct<{schema}>>",
    )
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def in_partitions(partitions: Sequence[Partition]) -> Column:
    """Build a predicate that matches the given partitions and allows partition pruning."""
    terms = [
        reduce(and_, (F.col(name).eqNullSafe(value) for name, value in spec.items()))
        for spec in partitions
    ]
    # Combine pairwise, since a long chain of ORs would overflow the planner's stack.
    while len(terms) > 1:
        terms = [
            reduce(or_, terms[start : start + 2]) for start in range(0, len(terms), 2)
        ]
    return terms[0] if terms else F.lit(False)


@dataclass(frozen=True)
class Table:
    """A table with the given ``schema``, stored at ``path``.

    Files are sorted by ``sort_by`` so that filters on those columns skip most row groups. Disabling ``rebalance``
    keeps the input partitioning, which avoids a shuffle but writes more files.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    rows_per_file: int = ROWS_PER_FILE
    rebalance: bool = True

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def overlaps(self, other: "Table") -> bool:
        """Return whether the two table paths are equal or one is nested inside the other."""
        outer, inner = sorted(
            (f"{table._files.uri(table.path)}/" for table in (self, other)), key=len
        )
        return inner.startswith(outer)

    def read(self) -> DataFrame:
        """Read the table, raising an error if it does not exist."""
        return self._scan()

    def read_or_empty(self) -> DataFrame:
        return (
            self.read() if self.exists() else empty_dataframe(self.spark, self.schema)
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``."""
        return [
            row.asDict() for row in df.select(*self.partition_by).distinct().collect()
        ]

    def rows_matching(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``, scanning only the partitions present in it."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        return filter_by_keys(
            self.read().filter(in_partitions(self.partitions_of(keys_df))),
            keys_df,
            *keys,
        )

    def create(
        self, df: DataFrame, validate: Callable[["Table"], object] | None = None
    ) -> None:
        """Create the table, making it visible only once fully written. Fail without changes if it exists.

        ``validate`` receives the staged data as a table and can raise to abort the write.
        """
        if self.exists():
            raise FileExistsError(f"The table {self.path} exists already")
        if self.format in TRANSACTIONAL_FORMATS and not validate:
            self._sized_writer(df).save(self.path)
            return
        staging = ManagedFolder(self.spark, self._files.parent(self.path), "_creating")
        try:
            self._sized_writer(df).save(staging.path)
            if validate:
                validate(replace(self, path=staging.path))
        except Exception:
            staging.remove()
            raise
        self._files.move(staging.path, self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not read from it. Fail if the path holds unrelated content."""
        self._refuse_other_content()
        self._sized_writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)

    def append(self, df: DataFrame, keep_together: Sequence[str] = ()) -> None:
        """Append rows. Staged files left by a crashed attempt are never committed.

        Rows with equal ``keep_together`` values go into one file, regardless of size, and become visible atomically.
        """
        self.recover()
        if self.format in TRANSACTIONAL_FORMATS:
            self._sized_writer(df).mode("append").save(self.path)
            return
        staging = ManagedFolder(self.spark, f"{self.path}/_staging", "append")
        if keep_together:
            repartitioned_df = self._conformed(df).repartitionByRange(
                *self.partition_by, *keep_together
            )
            self._writer(repartitioned_df).option("maxRecordsPerFile", 0).save(
                staging.path
            )
        else:
            self._sized_writer(df).save(staging.path)
        self._publish_files(staging.path)
        staging.remove()

    def insert_missing(self, df: DataFrame) -> None:
        """Idempotently insert the distinct rows that are not already in the table."""
        self.append(self._conformed(df).distinct().subtract(self.read_or_empty()))

    def append_once(self, df: DataFrame, writer_id: str, version: int) -> None:
        """Append rows exactly once per ``(writer_id, version)``, completing a partial commit if needed.

        The emptied staging directory is retained as a commit marker for the version.
        """
        self.recover()
        if self.format in TRANSACTIONAL_FORMATS:
            self._sized_writer(df).options(txnAppId=writer_id, txnVersion=version).mode(
                "append"
            ).save(self.path)
            return
        staging_path = f"{self.path}/_staging/{writer_id}-{version}"
        if not self._files.exists(f"{staging_path}/_SUCCESS"):
            writer = self._sized_writer(df).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "static").save(
                staging_path
            )
        self._publish_files(staging_path)

    def versions(self, writer_id: str) -> list[int]:
        """Return the sorted versions that ``append_once`` has recorded for ``writer_id``."""
        markers = self._files.glob(f"{self.path}/_staging", f"{writer_id}-*/_SUCCESS")
        return sorted(
            int(marker.removeprefix(f"{writer_id}-").removesuffix("/_SUCCESS"))
            for marker in markers
        )

    def replace_all(
        self, df: DataFrame, validate: Callable[["Table"], object] | None = None
    ) -> None:
        """Replace all rows in the table. ``df`` may read from this table if ``recover`` was called first.

        ``validate`` receives the staged data as a table and can raise to abort, leaving existing data intact.
        """
        self._refuse_other_content()
        self.recover()
        self._swap(df, self._data_files(self.path), validate)

    def rewrite(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files that contain a key from ``keys_df`` by applying ``transform`` to their rows.

        Other files are untouched. ``keys_df`` must include the partition columns and is evaluated twice.
        """
        self.recover()
        partitions = self.partitions_of(keys_df)
        if not partitions:
            return
        existing_df = self.read_or_empty().filter(in_partitions(partitions))
        if self.format in TRANSACTIONAL_FORMATS:
            predicates = (
                " AND ".join(f"{name} = {value!r}" for name, value in spec.items())
                for spec in partitions
            )
            writer = self._sized_writer(transform(existing_df)).mode("overwrite")
            writer.option("replaceWhere", " OR ".join(predicates)).save(self.path)
            return
        paths = []
        if self.exists():
            path_col = F.substring_index(
                "_metadata.file_path", "/", -len(self.partition_by) - 1
            ).alias("name")
            files_df = (
                filter_by_keys(existing_df.select(*keys, path_col), keys_df, *keys)
                .select("name")
                .distinct()
            )
            paths = [unquote(row.name) for row in files_df.collect()]
        self._swap(
            transform(
                self._scan(paths) if paths else empty_dataframe(self.spark, self.schema)
            ),
            paths,
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing all existing rows with matching keys. A key must not span partitions.

        ``df`` is evaluated several times, so materialise it if it is expensive to compute.
        """
        new_keys = df.select(*keys).distinct()
        new_rows = df.select(self.columns)
        self.rewrite(
            df,
            keys,
            lambda target: skew_join(target, new_keys, keys, "left_anti").unionByName(
                new_rows
            ),
        )

    def recover(self) -> None:
        """Complete any replacement interrupted by a crash, so it cannot undo or be missed by a later write."""
        for marker in self._files.glob(
            f"{self.path}/_staging", "replace-*/pending.json"
        ):
            self._publish_replacement(marker.removesuffix("/pending.json"))

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _scan(self, relative_paths: Sequence[str] = ()) -> DataFrame:
        """Read the given data files, or the whole table if none are given."""
        reader = self.spark.read.format(self.format)
        if self.format not in TRANSACTIONAL_FORMATS:
            reader = reader.schema(self.schema)
        if not relative_paths:
            return reader.load(self.path).select(self.columns)
        paths = [
            escape_glob(f"{self.path}/{relative_path}")
            for relative_path in relative_paths
        ]
        return reader.option("basePath", self.path).load(paths).select(self.columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.format(self.format)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(self.columns).to(StructType.fromDDL(self.schema))

    def _sized_writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that caps rows per file. Rebalancing coalesces small partitions and splits large ones."""
        df = self._conformed(df)
        balanced_df = df.hint("rebalance", *self.partition_by) if self.rebalance else df
        return self._writer(balanced_df).option("maxRecordsPerFile", self.rows_per_file)

    def _refuse_other_content(self) -> None:
        allowed_prefixes = (
            "_",
            ".",
            "part-",
            *(f"{name}=" for name in self.partition_by[:1]),
        )
        unexpected_names = [
            name
            for name in self._files.glob(self.path, "*")
            if not name.startswith(allowed_prefixes)
        ]
        if unexpected_names or self._files.is_file(self.path):
            raise FileExistsError(
                f"{self.path} is not such a table and will not be overwritten"
            )

    def _data_files(self, folder: str) -> list[str]:
        return self._files.glob(
            folder, "".join(f"{name}=*/" for name in self.partition_by) + "[!._]*"
        )

    def _publish_files(self, staging_path: str) -> None:
        self._files.move_all(self._data_files(staging_path), staging_path, self.path)

    def _swap(
        self,
        df: DataFrame,
        old_files: list[str],
        validate: Callable[["Table"], object] | None = None,
    ) -> None:
        staging = ManagedFolder(self.spark, f"{self.path}/_staging", "replace")
        staged_table = replace(self, path=f"{staging.path}/rows")
        self._sized_writer(df).save(staged_table.path)
        if validate:
            validate(staged_table)
        if self.format in TRANSACTIONAL_FORMATS:
            self.overwrite(staged_table.read())
        else:
            self._files.write_text(
                f"{staging.path}/pending.json", json.dumps(old_files)
            )
            self._publish_replacement(staging.path.rpartition("/")[2])
        staging.remove()

    def _publish_replacement(self, commit_id: str) -> None:
        """Retire the old files and commit the staged ones. Both steps skip moved files, so retries are safe."""
        staging = f"{self.path}/_staging/{commit_id}"
        old_files = set(
            json.loads(self._files.read_text(f"{staging}/pending.json"))
        ) & set(self._data_files(self.path))
        self._files.move_all(
            sorted(old_files), self.path, f"{self.path}/_retired/{commit_id}"
        )
        self._publish_files(f"{staging}/rows")
        self._files.move(f"{staging}/pending.json", f"{staging}/published.json")
