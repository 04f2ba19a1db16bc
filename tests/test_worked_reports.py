"""Check reports against hand-computed rows. Each case covers a null, a duplicate and a tie."""

import json
from datetime import timedelta
from decimal import Decimal

from tests.support import (
    AS_OF_DATE,
    LOAD_TIME,
    to_multiset,
    make_listing_tables,
    position,
    records,
)
from tickerloom.plans.market import feed
from tickerloom.plans.positions import analytics, resolution
from tickerloom.plans.proxy import research
from tickerloom.plans.ratings import audit, refresh
from tickerloom.plans.reconciliation import breaks
from tickerloom.plans.store import checks, coverage
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.output import Output
from tickerloom.sources.schemas import MARKET_REQUESTS_SCHEMA

BEFORE = AS_OF_DATE - timedelta(1)
AFTER = AS_OF_DATE + timedelta(1)
TEN = Decimal(10)


def make_market_pull_rows(*rows):
    return records("global_id asof_dt market_status", *rows)


def test_resolution_run_counts(spark, tables):
    listings = make_listing_tables("A", "B")
    data = tables(
        holdings=[
            *map(position, ["csusA", "csusA", "csusB", "csusNEW", "causCASH", None])
        ],
        symbol_map=listings["symbol_map"],
        market_daily=listings["market_daily"] * 2,
        desk_config=records(
            "symbol_pattern", ["usB"], ["_B"], kind="override", short_name="a"
        ),
    )
    assert to_multiset(resolution.resolution_run_counts(spark, data)) == to_multiset(
        [("P", AS_OF_DATE, 6, 2, 1, 5, 1, 1, 2)]
    )


def test_inactive_positions(spark, tables):
    holdings = [
        position(symbol, market_value=TEN) for symbol in ("csusA", "csusa ", "csusB")
    ]
    history = make_market_pull_rows(
        *[("GA", BEFORE, "DLST"), ("GA", BEFORE, "acqu"), ("GA", AS_OF_DATE, None)],
        *[
            ("GB", AS_OF_DATE, "ACTV"),
            ("GB", AS_OF_DATE, "PRIV"),
            ("GB", AFTER, "DLST"),
        ],
    )
    data = tables(
        holdings=[*holdings, position("csusA")],
        market_history=history,
        **make_listing_tables("A", "B"),
    )
    assert to_multiset(analytics.inactive_positions(spark, data)) == to_multiset(
        [("P", AS_OF_DATE, "CSUSA", "GA", "ACQU", BEFORE, 20)]
    )


def test_sector_exposure(spark, tables):
    holdings = [position("csusA", "2")] * 2 + [
        position("ptusA", "4"),
        position("csusNEW", None),
    ]
    data = tables(holdings=holdings, **make_listing_tables("A", gics_sector="10 "))
    assert to_multiset(
        analytics.sector_exposure(spark, data).drop("portcode", "asof_dt")
    ) == to_multiset(
        [
            ("10", False, 4, 4, 0, 3),
            ("UNCLASSIFIED", False, 0, 0, 0, 1),
            ("", True, 4, 4, 0, 4),
        ]
    )


def test_portfolio_concentration(spark, tables):
    sizes = [("B", "2.5"), ("B", "2.5"), ("A", "-5"), ("M", None), ("N", "0")]
    holdings = [
        position(f"csus{t}", size)
        for t, size in sizes + [(t, "1") for t in "CDEFGHIJKL"]
    ]
    data = tables(holdings=holdings, **make_listing_tables(*"ABCDEFGHIJKLMN"))
    assert to_multiset(analytics.portfolio_concentration(spark, data)) == to_multiset(
        [("P", AS_OF_DATE, 12, 20, "A", 0.9, 0.15)]
    )


def test_house_portfolio_overlap(spark, tables):
    house_holdings = [position(f"csus{ticker}", "2", portcode="h") for ticker in "ABCD"]
    sizes = [("A", "1"), ("A", "1"), ("B", "3"), ("C", "-1"), ("D", None)]
    data = tables(
        holdings=house_holdings
        + [position(f"csus{ticker}", size) for ticker, size in sizes],
        desk_config=records("portcode", ["h"], ["H "], [None], kind="weight"),
        **make_listing_tables(*"ABCD"),
    )
    assert to_multiset(analytics.house_portfolio_overlap(spark, data)) == to_multiset(
        [(AS_OF_DATE, "P", "H", 2, 4)]
    )


def test_portfolio_rating_profile(spark, tables):
    ratings = records(
        "store_id rating_date current_rating previous_rating",
        *[
            ("A", None, "CCC", None),
            ("a", AS_OF_DATE, "AA", "B"),
            ("A", AS_OF_DATE, "B", "AA"),
        ],
        *[("B", None, "AA", "AAA"), ("C", AS_OF_DATE, "aa", "B")],
    )
    holdings = [position(f"csus{ticker}") for ticker in "AABCD"]
    data = tables(
        holdings=holdings, rating_master=ratings, **make_listing_tables(*"ABCD")
    )
    assert to_multiset(analytics.portfolio_rating_profile(spark, data)) == to_multiset(
        [("P", AS_OF_DATE, "AA", 2, 3, 2, 1), ("P", AS_OF_DATE, "UNRATED", 2, 2, 0, 0)]
    )


def test_parent_group_exposure(spark, tables):
    market = records(
        "global_id company_id ultimate_parent_id",
        *[("GA", "a", "b"), ("GB", "b", "b"), ("GC", "c", "c"), ("GD", None, "b")],
    )
    sizes = [("A", "1"), ("A", "1"), ("A", None), ("B", "-3"), ("C", "4.9"), ("D", "9")]
    data = tables(
        holdings=[position(f"csus{ticker}", size) for ticker, size in sizes],
        symbol_map=make_listing_tables(*"ABCD")["symbol_map"],
        market_daily=market,
    )
    assert to_multiset(analytics.parent_group_exposure(spark, data)) == to_multiset(
        [("P", AS_OF_DATE, "B", 5, 2, 2)]
    )


def test_security_master_history(spark, tables):
    days = [AS_OF_DATE + timedelta(n) for n in range(5)]
    statuses = [(0, "actv"), (0, "DLST"), (1, "ACTV"), (1, "ACTV")]
    statuses += [(2, None), (3, None), (4, "ACTV")]
    history = make_market_pull_rows(
        *[("g", days[n], status) for n, status in statuses], (None, AS_OF_DATE, "ACTV")
    )
    periods = feed.security_master_history(spark, tables(market_history=history))
    assert to_multiset(
        periods, "version_no", "valid_from", "valid_to", "market_status"
    ) == to_multiset(
        [
            (1, days[0], days[2], "ACTV"),
            (2, days[2], days[4], None),
            (3, days[4], None, "ACTV"),
        ]
    )


def test_market_request_gaps(spark, tables):
    requests = records(
        "request_identifier",
        ["ok"],
        ["lost"],
        ["LOST "],
        ["blank"],
        request_id="research",
    )
    responses = records(
        "request_identifier global_id",
        ("OK", "g"),
        ("ok", None),
        ("blank", None),
        ("extra", "g"),
    )
    data = tables(
        market_requests=[*requests, {"request_identifier": "extra"}],
        market_history=responses,
    )
    assert to_multiset(
        feed.market_request_gaps(spark, data).drop("asof_dt")
    ) == to_multiset(
        [
            ("LOST", "unanswered", 2, 0),
            ("BLANK", "unidentified", 1, 1),
            ("EXTRA", "unrequested", 0, 1),
        ]
    )


def test_market_request_build(spark, tables, out):
    market = records(
        "global_id ticker feed_code",
        *[
            ("GA", "A", "a US Equity"),
            ("ga", "A", "A US Equity"),
            ("GB", "B", "B US   "),
        ],
        (None, "B", "X US Equity"),
        exch_code="US",
    )
    data = tables(
        holdings=map(position, ["csusA", "csusa", "csusNEW"]),
        symbol_map=make_listing_tables("A")["symbol_map"],
        market_daily=market,
        entities=records("short_name", "b", entity_type="Corporate"),
        market_requests=records(
            "request_identifier asof_date",
            *[("a us equity", BEFORE), ("/gid/GB", AS_OF_DATE)],
            request_id="research",
        ),
    )
    feed.market_request_build(spark, data, out, run_date=AFTER)
    for _ in range(2):
        assert to_multiset(feed.market_request_build(spark, data, out)) == to_multiset(
            [
                ("A US Equity", AS_OF_DATE, "research", "accounting", "CSUSA", False),
                ("/gid/GB", AS_OF_DATE, "research", "store", "e1", True),
            ]
        )
    archived_df = DatedArchive(
        Output(spark, f"{out}/market_requests"), "asof_date"
    ).read()
    assert archived_df.columns == list(MARKET_REQUESTS_SCHEMA)
    assert to_multiset(archived_df, "asof_date") == {(AS_OF_DATE,): 2, (AFTER,): 1}


def test_research_gaps(spark, tables):
    note_ages = [("A", 90), ("b", 91), ("B", -1), ("C", 0)]
    notes = [
        {
            "id": str(n),
            "entities": [name, None],
            "submitted_at": f"{AS_OF_DATE - timedelta(n)}T09:00:00",
        }
        for name, n in note_ages
    ]
    data = tables(
        holdings=[
            *[position(f"csus{t}", market_value=-TEN) for t in "ABB"],
            position("csusC"),
        ],
        entities=records("short_name", *"ABC", entity_type="Corporate"),
        relationships=records("parent_short_name", *"AAB", rel_type="Lead Analyst"),
        landed_files=[
            {"kind": "note_export", "body_text": "\n".join(map(json.dumps, notes))}
        ],
        **make_listing_tables(*"ABC"),
    )
    assert to_multiset(coverage.research_gaps(spark, data)) == to_multiset(
        [("B", 1, 20, True, AS_OF_DATE - timedelta(91)), ("C", 1, 0, False, AS_OF_DATE)]
    )


def test_analyst_workload(spark, tables):
    data = tables(
        holdings=[*[position("csusA", market_value=-TEN)] * 2, position("csusB")],
        entities=[
            *records("entity_id", ["ann"], ["bo"], entity_type="Contact"),
            *records("entity_id short_name", "1A", "2a", "3B", entity_type="Corporate"),
        ],
        relationships=[
            *records(
                "parent_id child_id",
                ("ann", "1"),
                ("1", "ann"),
                rel_type="Lead Analyst",
            ),
            *records("parent_id", *"123", child_id="ann", rel_type="Secondary Analyst"),
            {"parent_id": "bo", "child_id": "1", "rel_type": "Former Analyst"},
        ],
        **make_listing_tables("A", "B"),
    )
    assert to_multiset(coverage.analyst_workload(spark, data)) == to_multiset(
        [("ann", None, 1, 2, 2, 20), ("bo", None, 0, 0, 0, 0)]
    )


def test_store_integrity_checks(spark, tables):
    data = tables(
        entities=records("short_name", ["A"], ["a "], [None], entity_type="Corporate"),
        relationships=records(
            "parent_id parent_short_name child_id child_short_name",
            *[("e1", "A", "e3", None)] * 2,
            *[("e1", "A", "e1", "OLD"), ("gone", None, "e1", "A")],
            rel_type="Supplier",
        ),
    )
    assert to_multiset(
        checks.store_integrity_checks(spark, data).drop("record_kind")
    ) == to_multiset(
        [
            *[("e2", "shared_short_name", "e1"), ("e3", "no_short_name", "")],
            *[("r2", "repeated", "r1"), ("r4", "unknown_parent", "gone")],
            *[("r3", "self_loop", "e1"), ("r3", "outdated_child_name", "A")],
        ]
    )


def test_store_type_inventory(spark, tables):
    data = tables(
        entities=records("entity_type", *"aaA", [None]),
        relationships=records("rel_type", *"aA"),
    )
    assert to_multiset(checks.store_type_inventory(spark, data)) == to_multiset(
        [
            *[
                ("entity", "a", 2, "a"),
                ("entity", "A", 1, "a"),
                ("entity", None, 1, None),
            ],
            *[("relationship", "a", 1, "A"), ("relationship", "A", 1, "A")],
        ]
    )


def test_list_membership_breaks(spark, tables):
    holdings = [
        position(f"csus{t}", asof_dt=day)
        for day in (BEFORE, AS_OF_DATE, AS_OF_DATE)
        for t in "AB"
    ]
    data = tables(
        holdings=[*holdings, position("csusC", asof_dt=BEFORE)],
        desk_config=[{"entry_name": "mine", "portcode": "p", "display_name": "P"}],
        relationships=records(
            "child_short_name",
            *"bBCD",
            [None],
            rel_type="Includes",
            parent_short_name="P",
        ),
        **make_listing_tables(*"ABC"),
    )
    assert to_multiset(
        breaks.list_membership_breaks(spark, data).drop("list_name")
    ) == to_multiset(
        [
            ("A", "add", BEFORE, AS_OF_DATE, 2),
            ("C", "remove", BEFORE, BEFORE, 1),
            ("D", "remove", None, None, 0),
        ]
    )


def test_meeting_exposure(spark, tables):
    header = "MeetingID|MeetingDate|CUSIP|CompanyName|Ticker|VotingPolicyID|SEDOL|ISIN"
    meetings = [
        (1, AS_OF_DATE, "c"),
        (1, AS_OF_DATE, "C"),
        (2, AFTER, "X"),
        (3, BEFORE, "C"),
        (4, AS_OF_DATE, ""),
    ]
    lines = [f"{n}|{day:%m/%d/%Y}|{cusip}|||||" for n, day, cusip in meetings]
    holdings = records(
        "market_value side",
        *[(TEN, "L"), (TEN, "L"), (None, "L"), (TEN, "S")],
        cusip="c",
        security_type_code="csus",
    )
    manifest = {"kind": "proxy_manifest", "body_text": "\n".join([header, *lines])}
    data = tables(holdings=holdings, landed_files=[manifest])
    assert to_multiset(research.meeting_exposure(spark, data)) == to_multiset(
        [("1", AS_OF_DATE, "C", 0, 1, 20), ("2", AFTER, "X", 1, 0, 0)]
    )


def test_rating_request_list(spark, tables):
    data = tables(
        holdings=map(
            position, ["csusA", "csusA", "clusA", "csusB", "csusC", "csusNEW"]
        ),
        market_history=make_market_pull_rows(
            ("GA", AS_OF_DATE, "DLST"),
            ("GB", AS_OF_DATE, "ACTV"),
            ("GB", AS_OF_DATE, "PRIV"),
        ),
        **make_listing_tables(*"ABC"),
    )
    assert to_multiset(
        refresh.rating_request_list(spark, data).drop("id_type")
    ) == to_multiset(
        [("A", 2, "DLST", False), ("B", 1, "ACTV", True), ("C", 1, "UNKNOWN", True)]
    )


def test_short_name_mismatches(spark, tables):
    data = tables(
        market_history=records(
            "global_id exch_code",
            *[("G", "LN"), ("G", "LN"), ("H", None)],
            ticker="A",
            security_typ="Common Stock",
        ),
        rating_master=records(
            "global_id store_short_name",
            *[("g", "a ln "), ("g", "A"), ("G", None), ("H", "A"), (None, "A")],
        ),
    )
    mismatches = audit.short_name_mismatches(spark, data)
    assert to_multiset(
        mismatches, "master_id", "feed_ticker", "problem"
    ) == to_multiset([(2, "A LN", "different"), (3, "A LN", "no_short_name")])


def test_rating_exception_causes(spark, tables):
    data = tables(
        market_history=make_market_pull_rows(
            ("G", AS_OF_DATE, "PRIV"), ("G", AS_OF_DATE, "dlst"), ("G", AFTER, "ACTV")
        ),
        rating_audit=records(
            "security_identifier error_in is_processed",
            *[
                ("g", "Store", 0),
                ("G", "store", 0),
                (None, None, 0),
                ("G", "Store", None),
            ],
            asof_dt=AS_OF_DATE,
        ),
    )
    assert to_multiset(audit.rating_exception_causes(spark, data)) == to_multiset(
        [(1, "STORE", "DLST", 2, 1), (1, "", "UNKNOWN", 1, 0)]
    )


def test_audit_failure_streaks(spark, tables):
    attempts = records(
        "security_identifier batch_id is_processed error_message",
        *[("g", 1, 0, "a"), ("g", 1, 1, "b"), ("g", 2, None, "c")],
        *[("G", 5, 0, "d"), ("G", 5, 0, "e")],
        *[("once", 5, 0, "f"), (None, 1, 0, "g"), (None, 2, 0, "h")],
        logged_at=LOAD_TIME,
    )
    streaks = audit.audit_failure_streaks(spark, tables(rating_audit=attempts))
    assert to_multiset(streaks) == to_multiset([("G", 2, 2, 3, "e")])
