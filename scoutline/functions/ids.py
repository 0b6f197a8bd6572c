"""Helpers for ids and slot maps, which are ingested as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def _parse_integer(text: Column | str, data_type: str) -> Column:
    return F.when(
        F.rlike(text, F.lit(INTEGER_PATTERN)), F.trim(text).try_cast(data_type)
    )


def parse_id(text: Column | str) -> Column:
    """Parse a global id as a 64-bit integer, returning null for non-integer or out-of-range input."""
    return _parse_integer(text, "bigint")


def parse_slot(text: Column | str) -> Column:
    """Parse an in-game slot number as a 32-bit integer, returning null for non-integer or out-of-range input."""
    return _parse_integer(text, "int")


def format_slot_map(slot_map: Column | str) -> Column:
    """Format a slot map as comma-separated ``slot:id`` entries, sorted by slot."""
    entries = F.sort_array(F.map_entries(slot_map))
    return F.array_join(
        F.transform(entries, lambda entry: F.concat_ws(":", entry.key, entry.value)),
        ",",
    )


def resolve_slot(slot_map: str, slot: Column | str) -> Column:
    """Look up the global id for a slot, returning null if the slot is null or unmapped."""
    return F.try_element_at(slot_map, slot)
