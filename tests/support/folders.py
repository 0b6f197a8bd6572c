"""Build DataFrames, input tables and raw zone directories from test rows."""

import gzip
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoutline.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}
_MAPPING_KEYS = {
    "platform_game_id": "platformGameId",
    "esports_game_id": "esportsGameId",
    "tournament_id": "tournamentId",
    "team_mapping": "teamMapping",
    "participant_mapping": "participantMapping",
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table with an input table's schema from tuples or dicts. Missing fields are null."""
    fields = (
        field.split()
        for field in INPUT_SCHEMAS[table_name]
        .replace("<string, ", "<string,")
        .split(", ")
    )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_inputs(folder: Path, **tables) -> str:
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_file(root: Path, path: str, content) -> Path:
    """Write a file under ``root``, serializing non-string content as JSON and compressing ``.gz`` paths."""
    data = (content if isinstance(content, str) else json.dumps(content)).encode()
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(gzip.compress(data) if path.endswith(".gz") else data)
    return file


def write_mapping_file(root: Path, mappings, league="north") -> None:
    records = [
        {key: mapping[column] for column, key in _MAPPING_KEYS.items()}
        for mapping in mappings
    ]
    write_file(root, f"{league}/esports-data/mapping_data.json", records)


def list_data_files(table_dir: Path) -> set[Path]:
    """Return the data files visible to a table's readers, excluding staged and retired files."""
    return {
        path
        for path in table_dir.rglob("part-*")
        if not {"_staging", "_retired"} & set(path.parts)
    }
