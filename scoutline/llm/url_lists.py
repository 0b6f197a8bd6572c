"""Apply time-versioned URL blocklists and allowlists to each capture as of its fetch time.

An entry has a ``list_name``, a ``pattern``, an ``action`` (``block``, ``allow`` or ``remove``), a ``dated_at``
timestamp and an optional ``expires_at``. A pattern is a host, which also matches its subdomains, optionally followed
by leading path segments. Matching ignores the scheme, user, port, query, fragment and the case of the host.
This module uses only built-in Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.functions.evaluation import evaluate_once
from scoutline.llm.corpus import private_name, with_struct_fields
from scoutline.llm.joins import sparse_join, materialize_compact
from scoutline.operators.ordering import Ordered, first_per_group
from scoutline.operators.skew import skew_join

# In ascending order of priority, which breaks ties between entries with the same timestamp.
ACTIONS = ["remove", "allow", "block"]

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*((?:[^?#]*[^?#\s])?)"
_INTERVAL_COLUMNS = ["list_name", "pattern", "action", "valid_from", "valid_to"]
_CELL_BITS = range(3, 64, 5)
_MAX_TIMESTAMP = 2**63 - 1


def _parse_url(url: Column | str) -> Column:
    """Parse a URL into a struct of host ``labels`` and path ``segments``."""
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    labels = F.split(host, r"\.")
    segments = F.split(decoded_path, "/")
    return F.struct(
        F.array_remove(labels, "").alias("labels"),
        F.array_remove(segments, "").alias("segments"),
    )


def _format_pattern(labels: Column | str, segments: Column | str) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the validity interval ``[valid_from, valid_to)`` of each block or allow entry.

    An entry is valid until it expires or is superseded by a later entry for the same list and pattern; otherwise
    ``valid_to`` is null. Entries missing a host, a date or a known action are ignored, and a null list name is
    treated as empty. Duplicate entries are deduplicated by keeping the latest expiry.
    """
    expires_at = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    parsed = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        evaluate_once(_parse_url("pattern")).alias("address"),
        F.array_position(F.lit(ACTIONS), F.col("action")).cast("int").alias("strength"),
        F.unix_micros(F.col("dated_at").cast("timestamp")).alias("start"),
        F.coalesce(
            F.unix_micros(expires_at.cast("timestamp")), F.lit(_MAX_TIMESTAMP)
        ).alias("expiry"),
    )
    valid_entries = parsed.filter(
        "size(address.labels) > 0 AND strength > 0 AND start IS NOT NULL"
    )
    pattern = _format_pattern("address.labels", "address.segments").alias("pattern")
    changes = valid_entries.groupBy("list_name", pattern, "start").agg(
        F.max(F.struct("strength", "expiry")).alias("entry")
    )

    latest_first = Ordered.by_range(
        changes, ["list_name", "pattern"], [F.desc("start")]
    )
    with_next_start = latest_first.with_earlier_max("minus_next", -F.col("start")).rows
    end = F.least("entry.expiry", -F.col("minus_next"))
    intervals = with_next_start.filter(end > F.col("start")).select(
        "list_name",
        "pattern",
        F.element_at(F.lit(ACTIONS), F.col("entry.strength")).alias("action"),
        F.timestamp_micros("start").alias("valid_from"),
        F.timestamp_micros(F.nullif(end, F.lit(_MAX_TIMESTAMP))).alias("valid_to"),
    )
    return intervals.filter("action != 'remove'")


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best-matching interval's columns to each row, based on ``url`` and ``fetched_at``.

    Matching entries valid at fetch time are ranked by longest host, then longest path, then block before allow,
    then list name. If nothing matches, or the URL or timestamp is null or malformed, the interval columns are null
    and the row is not blocked. Duplicate rows are preserved, and existing columns with the same names are
    overwritten.
    """
    fetch_key = F.struct(
        F.col("url").cast("string").alias("url"),
        F.expr("try_cast(fetched_at AS timestamp) fetched_at"),
    )
    fetches = captures.select(fetch_key.alias("fetch")).distinct()
    matches = _join_as_of_fetch(
        fetches, materialize_compact(build_validity_intervals(entries), "intervals")
    )
    precedence = [
        F.desc("n_labels"),
        F.desc("n_segments"),
        F.desc(F.col("action") == "block"),
        "list_name",
    ]
    interval_col = private_name("interval")
    decisions = first_per_group(matches, ["fetch"], precedence).select(
        "fetch", F.struct(*_INTERVAL_COLUMNS).alias(interval_col)
    )

    joined = sparse_join(
        captures, fetch_key, materialize_compact(decisions, "decisions"), "left"
    )
    blocked = F.col(interval_col)["action"].eqNullSafe("block").alias("blocked")
    fields = F.struct(
        blocked, *(F.col(interval_col)[name].alias(name) for name in _INTERVAL_COLUMNS)
    )
    return with_struct_fields(joined, fields).drop(interval_col)


def _join_as_of_fetch(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join fetches to intervals, using equi-joins so that adaptive query execution can split skewed keys.

    Time is binned into cells of several sizes, and each interval uses the smallest size at which it spans at most
    two cells. Intervals for the same list and pattern do not overlap, so few of them share a cell, and a fetch is
    never joined to the full history of a frequently updated pattern.
    """
    start_sql = "unix_micros(valid_from)"
    end_sql = f"nvl(unix_micros(valid_to), {_MAX_TIMESTAMP}) - 1"
    when_clauses = (
        f"WHEN shiftright({end_sql}, {bits}) - shiftright({start_sql}, {bits}) <= 1 THEN {bits}"
        for bits in _CELL_BITS
    )
    with_cell_size = intervals.selectExpr(
        "*", f"CASE {' '.join(when_clauses)} END AS bits"
    )
    cells = with_cell_size.selectExpr(
        "*",
        f"explode(sequence(shiftright({start_sql}, bits), shiftright({end_sql}, bits))) AS cell",
    )
    cell_sizes = with_cell_size.groupBy("pattern").agg(
        F.collect_set("bits").alias("sizes")
    )

    candidates = skew_join(
        _explode_url_patterns(fetches, intervals), cell_sizes, ["pattern"]
    ).withColumn("bits", F.explode("sizes"))
    probes = candidates.drop("sizes").selectExpr(
        "*", "shiftright(unix_micros(fetch.fetched_at), bits) AS cell"
    )
    matches = probes.join(cells, ["pattern", "bits", "cell"])
    return matches.filter(
        f"unix_micros(fetch.fetched_at) BETWEEN {start_sql} AND {end_sql}"
    )


def _explode_url_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into every pattern its URL matches, up to the maximum host and path depth in ``intervals``."""
    max_labels, max_segments = intervals.selectExpr(
        "nvl(max(size(split(substring_index(pattern, '/', 1), '[.]'))), 1)",
        "nvl(max(regexp_count(pattern, '/')), 0)",
    ).first()
    parsed = with_struct_fields(fetches, _parse_url("fetch.url")).filter(
        "size(labels) > 0"
    )
    hosts = parsed.selectExpr(
        "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS n_labels"
    )
    paths = hosts.selectExpr(
        "*",
        f"explode(sequence(0, least(size(segments), {max_segments}))) AS n_segments",
    )
    pattern = _format_pattern(
        F.expr("slice(labels, -n_labels, n_labels)"),
        F.expr("slice(segments, 1, n_segments)"),
    )
    return paths.select("fetch", "n_labels", "n_segments", pattern.alias("pattern"))
