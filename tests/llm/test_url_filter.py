"""URL filter tests. All sites and blocklists are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from urllib.parse import urlsplit

import pytest

from hearthcast.llm.url_filter import (
    ACTIONS,
    drop_blocked,
    evaluate_urls,
    build_validity_intervals,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import assert_rows, create_df, get_physical_plan

CAPTURE_COLUMNS = {"page_id": "bigint", "url": "string", "fetched_at": "timestamp"}
BLOCKLIST_COLUMNS = {
    "pattern": "string",
    "action": "string",
    "category": "string",
    "listed_on": "string",
}

BLOCKLIST_LOG = [
    ("Bad.example", "block", "spam", "2020-01-10"),
    ("bad.example", "block", "spam", "2020-01-12"),
    ("http://bad.example/", "remove", None, "2020-01-20"),
    ("bad.example", "block", "malware", "2020-01-25"),
    ("bad.example", "allow", "appeal", "2020-01-25"),
    ("bad.example/help", "allow", None, None),
    (None, "block", "spam", "2020-01-01"),
    ("good.example", "frown", "spam", "2020-01-01"),
    ("good.example", None, None, None),
]


def make_january_timestamp(day: int, seconds: int = 0) -> datetime:
    return datetime(2020, 1, day, tzinfo=UTC) + timedelta(seconds=seconds)


def test_builds_validity_intervals_from_blocklist_log(spark):
    expected = [
        ("bad.example", "block", "spam", date(2020, 1, 10), date(2020, 1, 20)),
        ("bad.example", "block", "malware", date(2020, 1, 25), None),
        ("bad.example/help", "allow", None, None, None),
    ]
    assert_rows(
        build_validity_intervals(
            with_conflicting_columns(
                create_df(spark, BLOCKLIST_LOG * 2, BLOCKLIST_COLUMNS)
            )
        ),
        expected,
    )


def test_interval_boundaries_and_edge_case_urls(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    blocked = [
        (1, "http://bad.example", make_january_timestamp(10)),
        (
            2,
            "HTTPS://me:pw@WWW.Bad.Example.:8080/helper?x=/help",
            make_january_timestamp(20, -1),
        ),
        (None, "bad.example#/help", make_january_timestamp(25)),
        (4, "//bad.example/a/help", None),
        (
            5,
            "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
            make_january_timestamp(11),
        ),
    ]
    allowed = [
        (1, "http://bad.example", make_january_timestamp(10, -1)),
        (6, "http://bad.example", make_january_timestamp(20)),
        (6, "http://bad.example", make_january_timestamp(20)),
        (7, "http://m.bad.example/help/faq", make_january_timestamp(11)),
        (8, "http://notbad.example/bad.example", make_january_timestamp(11)),
        (9, "http://bad.example@good.example", make_january_timestamp(11)),
        (10, "http://[::1]:80/", make_january_timestamp(11)),
        (11, "", make_january_timestamp(11)),
        (None, None, None),
    ]
    filtered_df = drop_blocked(
        with_conflicting_columns(create_df(spark, blocked + allowed, CAPTURE_COLUMNS)),
        create_df(spark, BLOCKLIST_LOG, BLOCKLIST_COLUMNS),
    )
    assert_rows(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in allowed])


def test_url_decisions_match_point_in_time_log_replay(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("hearthcast.operators.skew.BROADCAST_BYTES", 0)
    rng = random.Random(0)

    def random_url() -> str:
        return ".".join(
            [*rng.choices("ab", k=rng.randint(0, 3)), "example"]
        ) + "/x" * rng.randint(0, 2)

    log = [
        (random_url(), rng.choice(ACTIONS), "any", f"2020-01-{rng.randint(1, 28):02}")
        for _ in range(150)
    ]
    captures = [
        (
            n,
            f"https://{random_url()}",
            make_january_timestamp(1, rng.randrange(29 * 86_400)),
        )
        for n in range(400)
    ]

    def replay_log(page_id: int, url: str, fetched_at: datetime) -> tuple:
        sorted_log = sorted(
            (day, ACTIONS.index(action), pattern) for pattern, action, _, day in log
        )
        state = {
            pattern: ACTIONS[rank]
            for day, rank, pattern in sorted_log
            if day <= str(fetched_at)
        }
        page, matches = urlsplit(url), []
        for pattern, action in state.items():
            entry = urlsplit(f"//{pattern}")
            if (
                action != "remove"
                and page.netloc.endswith(entry.netloc)
                and page.path.startswith(entry.path)
            ):
                matches.append(
                    (len(entry.netloc), len(entry.path), action == "block", pattern)
                )
        return page_id, *max(matches, default=(0, 0, False, None))[2:]

    decisions_df = evaluate_urls(
        create_df(spark, captures, CAPTURE_COLUMNS),
        create_df(spark, log, BLOCKLIST_COLUMNS),
    )
    assert not any(
        name in get_physical_plan(decisions_df)
        for name in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    assert_rows(
        decisions_df.select("page_id", "blocked", "pattern"),
        [replay_log(*capture) for capture in captures],
    )


@pytest.mark.parametrize(
    "captures, log",
    [
        ([], BLOCKLIST_LOG),
        ([(1, "http://bad.example", make_january_timestamp(11))], []),
    ],
)
def test_empty_tables(spark, captures, log):
    assert drop_blocked(
        create_df(spark, captures, CAPTURE_COLUMNS),
        create_df(spark, log, BLOCKLIST_COLUMNS),
    ).count() == len(captures)
