"""Judging crawled URLs by the lists that were in force when they were fetched, with built-in functions only.

A list is a log of dated entries: from this day on, block or allow this site or path, or stop
listing it. Consecutive entries become validity intervals, and an as-of join picks for each capture
the intervals that hold its fetch time. Days begin at midnight UTC.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.operators.skew import materialize_and_join
from hearthcast.storage import materialize

# What an entry may say. Of several for one pattern and day, the one that stands later here wins.
ACTIONS = ["remove", "allow", "block"]

# An optional scheme and user, the host, an optional port, and the path up to query or fragment.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_MICROSECONDS_PER_DAY = 86_400_000_000


def _extract_host_labels(url: Column) -> Column:
    """The host's labels, lower-cased, from the top-level domain down."""
    return F.reverse(
        F.array_remove(
            F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
        )
    )


def _extract_path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(F.reverse(labels), "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn entries (``pattern``, ``action``, ``category``, ``listed_on``) into the periods in which they hold.

    A pattern is a domain, which covers its subdomains, and optionally a path, which covers what lies
    below it. An entry holds until the pattern's next. One without a date has held from the start, one
    without a host is ignored, and so is an action that is not in ``ACTIONS``. Entries are first reduced to one
    a day, so the calendar bounds a pattern's history however often it is listed.

    Returns:
        ``pattern`` in normal form, ``action``, ``category``, ``valid_from`` and the exclusive ``valid_to``.
        A null date leaves that end open.
    """
    pattern = F.col("pattern").cast("string")
    ruling = F.struct(
        F.array_position(F.lit(ACTIONS), F.col("action")).alias("rank"),
        "action",
        F.col("category").cast("string"),
    )
    usable = entries.filter(
        (F.size(_extract_host_labels(pattern)) > 0) & F.col("action").isin(ACTIONS)
    ).select(
        _build_pattern(
            _extract_host_labels(pattern), _extract_path_segments(pattern)
        ).alias("pattern"),
        F.col("listed_on").cast("date").alias("valid_from"),
        ruling.cast("struct<rank: bigint, action: string, category: string>").alias(
            "ruling"
        ),
    )
    daily = usable.groupBy("pattern", "valid_from").agg(F.max("ruling").alias("ruling"))
    history = Window.partitionBy("pattern").orderBy("valid_from")
    changes = daily.withColumn("before", F.lag("ruling").over(history)).filter(
        "NOT ruling <=> before"
    )
    intervals = changes.withColumn(
        "valid_to", F.lead("valid_from").over(history)
    ).filter("ruling.action != 'remove'")
    return intervals.select(
        "pattern", "ruling.action", "ruling.category", "valid_from", "valid_to"
    )


def _in_force(interval: Column) -> Column:
    begun = F.coalesce(interval["valid_from"] <= F.col("day"), F.lit(True))
    return begun & (
        interval["valid_to"].isNull() | (F.col("day") < interval["valid_to"])
    )


def _with_matching_rule(
    captures: DataFrame, entries: DataFrame, *kept: Column | str
) -> DataFrame:
    """The ``kept`` columns of each capture, and the ``ruling`` of the most specific entry in force."""
    intervals = materialize(build_validity_intervals(entries))
    depths = [
        F.max(F.size(parts(F.col("pattern"))))
        for parts in (_extract_host_labels, _extract_path_segments)
    ]
    n_labels, n_segments = (depth or 0 for depth in intervals.agg(*depths).first())

    # No pattern looks deeper, so captures that agree this far and in their day are judged once.
    url = F.col("url").cast("string")
    day = F.floor(
        F.unix_micros(F.col("fetched_at").cast("timestamp")) / _MICROSECONDS_PER_DAY
    )
    address = F.struct(
        F.slice(_extract_host_labels(url), 1, n_labels).alias("labels"),
        F.slice(_extract_path_segments(url), 1, n_segments).alias("segments"),
        F.date_from_unix_date(day.cast("int")).alias("day"),
    )
    addressed = captures.select(*kept, address.alias("address"))
    covering = (
        addressed.select("address")
        .distinct()
        .select("address", "address.*")
        .withColumn(
            "n_labels", F.explode(F.transform("labels", lambda _, place: place + 1))
        )
        .withColumn("n_segments", F.explode(F.sequence(F.lit(0), F.size("segments"))))
        .withColumn(
            "pattern",
            _build_pattern(
                F.slice("labels", 1, "n_labels"), F.slice("segments", 1, "n_segments")
            ),
        )
    )
    histories = intervals.groupBy("pattern").agg(
        F.collect_list(F.struct(*intervals.columns)).alias("history")
    )
    active = materialize_and_join(covering, histories, ["pattern"]).select(
        "address",
        "n_labels",
        "n_segments",
        F.explode(F.filter("history", _in_force)).alias("ruling"),
    )
    rulings = active.groupBy("address").agg(
        F.max_by("ruling", F.struct("n_labels", "n_segments")).alias("ruling")
    )
    judged = materialize_and_join(addressed, rulings, ["address"], "left")
    return judged.withColumn("blocked", F.expr("ruling.action <=> 'block'"))


def evaluate_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture (``page_id``, ``url``, ``fetched_at``) by the entries in force at its fetch time.

    The entry with the longest domain decides, and among those the one with the longest path. Scheme,
    user, port, query, fragment and the case of the host are ignored. A capture without a time is
    judged by the list's final state, and one without a URL matches nothing. Repeated rows each come
    back, ids may be null, and other columns are ignored.

    Returns:
        ``page_id``, ``url``, ``fetched_at``, ``blocked``, and the deciding row of ``validity_intervals``,
        whose columns are null if there is none.
    """
    own = ["page_id", "url", "fetched_at"]
    return _with_matching_rule(captures, entries, *own).select(
        *own, "blocked", "ruling.*"
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures, unchanged, that ``url_verdicts`` does not block."""
    return (
        _with_matching_rule(captures, entries, F.struct("*").alias("row"))
        .filter(~F.col("blocked"))
        .select("row.*")
    )
