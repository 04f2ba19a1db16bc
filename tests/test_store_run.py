"""End-to-end tests for the store refresh, using synthetic exports, some deliberately malformed."""

import inspect
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import AS_OF_DATE, create_arrow_table, to_multiset, records
from tickerloom.operators.entities import record_changes
from tickerloom.plans import store_run
from tickerloom.plans.desk import Desk
from tickerloom.plans.store.delivery import store_outbox_delivery
from tickerloom.plans.store_run import store_refresh_run
from tickerloom.sources.schemas import TABLE_SCHEMAS

EXPECTED_REFRESHED_ROWS = [
    ("a", "NEW", "OLD", 2, "Energy", "", "", True, None),
    ("b", "ADDED", None, 1, "", "", "", True, "unknown_ticker"),
]


def make_relationship_xml(edge_id, rel_type, parent, child):
    endpoints_xml = (
        f'<parent id="{parent}"/><child id="{child}"><name>{child}</name></child>'
    )
    return f'<relationship><id>{edge_id}</id><type id="1">{rel_type}</type>{endpoints_xml}</relationship>'


@pytest.fixture
def outdated(tables):
    """Create a stale store: one company has a new ticker and wrong sector, another is export-only."""
    edges = [
        make_relationship_xml("r2", "1-GICS Sector", "a", "Banks"),
        make_relationship_xml("r3", "Lead Analyst", "b", "ann"),
        make_relationship_xml("r4", "Supplier", "a", ""),
    ]
    companies = [
        f'{{"id": "{entity_id}", "short-name": "{name}", "entity-type": "Corporate"}}'
        for entity_id, name in (("a", "OLD"), ("b", "ADDED"), ("", "NAMELESS"))
    ]
    return tables(
        entities=records(
            "entity_id short_name entity_type",
            *[("a", "OLD", "Corporate"), ("ann", None, "Contact")],
            ("energy", "Energy - Sector", "GICS Sector"),
        ),
        relationships=records(
            "rel_type parent_id parent_short_name child_id child_short_name",
            ("Lead Analyst", "ann", "stale", "a", "OLD"),
        ),
        market_history=records(
            "global_id ticker exch_code asof_dt",
            *[
                ("G", "OLD", "US", AS_OF_DATE - timedelta(7)),
                ("G", "NEW", "US", AS_OF_DATE),
            ],
        ),
        market_daily=records(
            "company_id ticker exch_code id_isin feed_code gics_sector_name px_last",
            ("c", "NEW", "US", "I", "NEW US Equity", "Energy", Decimal(1)),
        ),
        landed_files=[
            *records(
                "kind file_name body_text",
                (
                    "entity_export",
                    "e.json",
                    f'{{"entities": [{", ".join(companies)}]}}',
                ),
                (
                    "relationship_export",
                    "r",
                    f"<relationships>{''.join(edges)}</relationships>",
                ),
                ("relationship_export", "cut", "<relationships>"),
                ("proxy_manifest", "m", "MeetingID|ISIN\n1|I"),
            ),
            {"kind": "proxy_report", "file_name": "1_.pdf", "attachment": b"x"},
        ],
    )


def append_rows(data_dir, table, rows):
    path = f"{data_dir}/{table}.parquet"
    pq.write_table(
        create_arrow_table(table, [*pq.read_table(path).to_pylist(), *rows]), path
    )


def assert_reports_match_full_diff(desk, run_date):
    """Assert that each step's reported changes match a full diff against the previous snapshot."""
    snapshots = {table: desk.input(table) for table in store_run.PRIMARY_KEYS}
    for step in store_run.MUTATING_STEPS:
        release = desk.output(f"store_refresh_run/{step}", run_date).current()
        for table in snapshots.keys() & release.parts.keys():
            before_df, snapshots[table] = snapshots[table], release.read(table).select(
                *TABLE_SCHEMAS[table]
            )
            expected = to_multiset(
                record_changes(
                    before_df, snapshots[table], store_run.PRIMARY_KEYS[table]
                )
            )
            assert to_multiset(release.read(f"changed_{table}")) == expected, (
                step,
                table,
            )
            assert release.facts[f"changed_{table}"] == expected.total()


def test_untouched_records_are_excluded_from_diff(spark, outdated, out, monkeypatch):
    append_rows(outdated, "entities", [{"entity_id": "idle"}])
    append_rows(outdated, "relationships", [{"edge_id": "idle", "parent_id": "idle"}])
    compared_ids = set()

    def spy_record_changes(before_df, after_df, key):
        compared_ids.update(to_multiset(before_df, key), to_multiset(after_df, key))
        return record_changes(before_df, after_df, key)

    monkeypatch.setattr(store_run, "record_changes", spy_record_changes)
    assert to_multiset(
        store_refresh_run(spark, outdated, out, run_date=AS_OF_DATE)
    ) == to_multiset(EXPECTED_REFRESHED_ROWS)
    assert ("a",) in compared_ids and ("idle",) not in compared_ids
    assert_reports_match_full_diff(Desk(spark, outdated, out), AS_OF_DATE)


@pytest.mark.parametrize(
    "table, rows",
    [
        ("entities", records("entity_id short_name", ("ann", "ANN"), ("a", "OLD"))),
        ("relationships", records("edge_id parent_id", (None, "a"), ("loose", None))),
    ],
    ids=["repeated", "null"],
)
def test_reports_match_full_diff_with_duplicate_or_null_ids(
    spark, outdated, out, table, rows
):
    append_rows(outdated, table, rows)
    store_refresh_run(spark, outdated, out, run_date=AS_OF_DATE)
    assert_reports_match_full_diff(Desk(spark, outdated, out), AS_OF_DATE)


def reference_upsert(existing, incoming, columns):
    rows_by_key = {row[columns[0]]: row for row in existing}
    max_seq = max(row["seq"] for row in existing)
    for key, values in sorted(incoming.items()):
        max_seq += key not in rows_by_key
        rows_by_key[key] = dict(
            zip(columns, values), seq=rows_by_key.get(key, {"seq": max_seq})["seq"]
        )
    return list(rows_by_key.values())
