import base64
import hashlib
import json
import time
import uuid
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    AS_OF_DATE,
    to_multiset,
    corrupt_columns,
    create_df,
    get_executed_plan,
    records,
    run_sql,
    get_sample_data_dir,
    collect_shuffle_stats,
)
from tickerloom.definitions import get_sql_definition
from tickerloom.operators.messages import build_note_messages
from tickerloom.plans.proxy.research import proxy_notes
from tickerloom.plans.store.delivery import proxy_delivery_report, store_outbox_delivery
from tickerloom.sinks import delivery, store_client
from tickerloom.sinks.archive import DatedArchive
from tickerloom.sinks.delivery import (
    Courier,
    ReplaySender,
    get_attempts_table,
    add_delivery_status,
)
from tickerloom.sinks.output import Output
from tickerloom.sinks.store_client import (
    MESSAGE_BYTES,
    StoreResponse,
    Backoff,
    DropFolder,
    attempts,
)

MESSAGE_IDS = [f"m{n}" for n in range(12)]
FAST_BACKOFF = Backoff(first_pause=0.01)
LEDGER_COLUMNS = ("message_id", "attempt", "status", "status_code", "error")


def make_recording_store(folder, responses=None):
    """Return a fake store class that writes a file per accepted message, exposing duplicate sends.

    `responses` maps each message to its status codes by attempt. The last code repeats, and the
    default is 201.
    """

    class FakeStore:
        def receipt(self, message_id):
            return StoreResponse(201) if any(folder.glob(f"{message_id}.*")) else None

        def send(self, message):
            name = message.get("entity") or message["message_id"]
            code = (responses or {}).get(name, [201])[: message["attempt"]][-1]
            if code in (200, 201, 204, "answer lost"):
                (folder / f"{message['message_id']}.{uuid.uuid4().hex}").touch()
            if isinstance(code, str):
                raise ConnectionError(code)
            return StoreResponse(
                code, f"said {code}", f"notes/{name}", retry_after=500 * (code == 429)
            )

    return FakeStore


@pytest.fixture
def sent(tmp_path):
    folder = tmp_path / "sent"
    folder.mkdir()
    return folder


def create_messages_df(spark, held=()):
    rows = [
        (message_id, "no_attachment" if message_id in held else None)
        for message_id in MESSAGE_IDS
    ]
    return create_df(spark, "message_id string, obstacle string", rows)


def test_rerun_retries_only_failed_and_held_messages(spark, sent, out):
    ledger = get_attempts_table(Output(spark, out))
    first_sender = Courier(
        ledger,
        make_recording_store(sent, {"m1": ["store is busy"]}),
        2,
        Backoff(tries=1),
    )
    first_sender.deliver(create_messages_df(spark, held={"m2"}))
    second_sender = Courier(ledger, make_recording_store(sent), connections=2)
    second_sender.deliver(create_messages_df(spark))
    second_sender.deliver(create_messages_df(spark))

    assert Counter(path.stem for path in sent.iterdir()) == Counter(MESSAGE_IDS)
    assert to_multiset(
        ledger.read(), "message_id", "attempt", "status", "error"
    ) == to_multiset(
        [
            ("m1", 1, "failed", "ConnectionError: store is busy"),
            ("m2", 1, "held", "no_attachment"),
            *[
                (message_id, 2 if message_id in ("m1", "m2") else 1, "delivered", None)
                for message_id in MESSAGE_IDS
            ],
        ]
    )


def test_transient_error_is_retried_and_both_attempts_are_recorded(spark, sent, out):
    ledger = get_attempts_table(Output(spark, out))
    sender = Courier(
        ledger, make_recording_store(sent, {"m0": [503, 201]}), 1, FAST_BACKOFF
    )
    sender.deliver(create_messages_df(spark).filter("message_id = 'm0'"))
    assert to_multiset(ledger.read(), *LEDGER_COLUMNS) == to_multiset(
        [("m0", 1, "failed", 503, "said 503"), ("m0", 2, "delivered", 201, None)]
    )
    assert len(list(sent.iterdir())) == 1
    assert [row.attempt for row in ledger.read().orderBy("attempted_at").collect()] == [
        1,
        2,
    ]


def test_live_and_replay_senders_write_identical_ledgers(spark, sent, out):
    codes = [
        [200],
        [503, 201],
        [403, 204],
        [500],
        [500, 503, 500, 503, 201],
        [503, 413],
    ]
    responses = dict(zip(MESSAGE_IDS, codes * 2))
    responses_df = create_df(
        spark,
        "answer_id int, action string, target string, attempt_no int, status_code int",
        [
            (0, "note", name, *response)
            for name in MESSAGE_IDS
            for response in enumerate(responses[name], 1)
        ],
    ).selectExpr("*", "concat('said ', status_code) as reason")
    live_ledger, replay_ledger = (
        get_attempts_table(Output(spark, f"{out}/{name}")) for name in "ab"
    )
    notes_df = create_messages_df(spark, held={"m7"}).selectExpr(
        "*", "message_id as entity"
    )
    for expected_attempts in (23, 38):
        Courier(
            live_ledger, make_recording_store(sent, responses), 2, FAST_BACKOFF
        ).deliver(notes_df)
        ReplaySender(replay_ledger, responses_df).deliver(notes_df)
        assert to_multiset(live_ledger.read(), *LEDGER_COLUMNS) == to_multiset(
            replay_ledger.read(), *LEDGER_COLUMNS
        )
        assert live_ledger.read().count() == expected_attempts


@pytest.fixture
def pauses(monkeypatch):
    """Record retry delays using a fake monotonic clock that only advances on sleep."""
    delays = []
    fake_clock = SimpleNamespace(
        sleep=delays.append, monotonic=lambda: sum(delays), time_ns=time.time_ns
    )
    monkeypatch.setattr(store_client, "time", fake_clock)
    return delays


def get_delivery_attempts(sent_dir, responses, retry_policy):
    queue = [
        {"message_id": message_id, "attempt": 1, "obstacle": None}
        for message_id in responses
    ]
    outcomes = attempts(
        make_recording_store(sent_dir, responses)(), queue, retry_policy
    )
    return [(outcome["message_id"], outcome["status_code"]) for outcome in outcomes]


def test_backoff_doubles_up_to_max_delay_until_retries_are_exhausted(sent, pauses):
    assert (
        get_delivery_attempts(sent, {"a": [503]}, Backoff(tries=6, longest_pause=5))
        == [("a", 503)] * 6
    )
    assert all(
        limit / 2 <= delay <= limit
        for delay, limit in zip(pauses, [1, 2, 4, 5, 5], strict=True)
    )


def test_retry_after_is_honoured_up_to_max_delay(sent, pauses):
    get_delivery_attempts(sent, {"a": [429, 200]}, Backoff(longest_pause=900))
    get_delivery_attempts(sent, {"b": [429, 200]}, Backoff(longest_pause=60))
    assert pauses == [500, 60]


def test_backoff_does_not_block_other_messages_and_rejection_is_not_retried(
    sent, pauses
):
    responses = {"a": [503, 201], "b": [400, 201], "c": [204]}
    assert get_delivery_attempts(sent, responses, Backoff()) == [
        ("a", 503),
        ("b", 400),
        ("c", 204),
        ("a", 201),
    ]


def test_retry_queue_is_bounded_during_outage(sent, pauses):
    retry_policy = Backoff(tries=2, waiting_bytes=3 * MESSAGE_BYTES)
    pending_ids, max_pending = set(), 0
    for message_id, _ in get_delivery_attempts(
        sent, dict.fromkeys(MESSAGE_IDS, [503]), retry_policy
    ):
        pending_ids ^= {message_id}
        max_pending = max(max_pending, len(pending_ids))
    assert not pending_ids and max_pending == 3 + 1


def test_circuit_breaker_skips_remaining_messages_during_outage(sent, pauses):
    retry_policy = Backoff(tries=2, waiting_bytes=0, outage_after=3)
    attempted = [(message_id, 503) for message_id in MESSAGE_IDS[:3] for _ in range(2)]
    skipped = [(message_id, None) for message_id in MESSAGE_IDS[3:]]
    assert (
        get_delivery_attempts(sent, dict.fromkeys(MESSAGE_IDS, [503]), retry_policy)
        == attempted + skipped
    )


@pytest.mark.parametrize("code", [201, 403])
def test_intermittent_errors_do_not_trip_circuit_breaker(sent, pauses, code):
    expected = list(zip(MESSAGE_IDS, [500, 500, code] * 4))
    responses = {message_id: [status_code] for message_id, status_code in expected}
    assert (
        get_delivery_attempts(sent, responses, Backoff(tries=1, outage_after=3))
        == expected
    )


def test_messages_held_during_outage_are_sent_before_failing_messages(spark, sent, out):
    ledger = get_attempts_table(Output(spark, out))
    retry_policy = Backoff(2, 0, outage_after=2)
    unavailable_store = make_recording_store(sent, dict.fromkeys(MESSAGE_IDS, [503]))
    Courier(ledger, unavailable_store, 1, retry_policy).deliver(
        create_messages_df(spark)
    )
    status_df = add_delivery_status(create_messages_df(spark), ledger)
    assert to_multiset(status_df, "status", "error") == {
        ("failed", "said 503"): 2,
        ("held", "store_unavailable"): len(MESSAGE_IDS) - 2,
    }
    failures = {
        row.message_id: [500] for row in status_df.filter("status = 'failed'").collect()
    }
    Courier(ledger, make_recording_store(sent, failures), 1, retry_policy).deliver(
        create_messages_df(spark)
    )
    assert Counter(path.stem for path in sent.iterdir()) == Counter(
        {*MESSAGE_IDS} - {*failures}
    )


def test_message_at_rejection_limit_is_skipped_until_limit_is_raised(spark, sent, out):
    ledger = get_attempts_table(Output(spark, out))
    store = make_recording_store(
        sent, {"m0": [413, 413, 201], "m1": [503], "m2": ["timed out"]}
    )
    notes_df = create_messages_df(spark, held={"m3"}).filter(
        "message_id in ('m0', 'm1', 'm2', 'm3')"
    )
    for _ in range(3):
        Courier(ledger, store, 1, Backoff(tries=1), most_refusals=2).deliver(notes_df)
    assert to_multiset(
        add_delivery_status(notes_df, ledger), "message_id", "attempts", "status_code"
    ) == to_multiset([("m0", 2, 413), ("m1", 3, 503), ("m2", 3, None), ("m3", 3, None)])
    Courier(ledger, store, 1, Backoff(tries=1), most_refusals=3).deliver(notes_df)
    assert [path.stem for path in sent.iterdir()] == ["m0"]


def test_message_is_not_resent_after_lost_response(sent, pauses):
    assert get_delivery_attempts(sent, {"a": ["answer lost", 200]}, Backoff()) == [
        ("a", None),
        ("a", 201),
    ]
    assert len(list(sent.iterdir())) == 1


def test_sent_but_uncommitted_batch_is_not_resent(spark, sent, out, monkeypatch):
    output = Output(spark, out)
    sender = Courier(
        get_attempts_table(output),
        make_recording_store(sent),
        connections=2,
        wave_size=4,
    )
    original_create_text = output.folder.create_text

    def fail_on_second_batch(name, text):
        if output.latest():
            raise InterruptedError
        original_create_text(name, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(output.folder, "create_text", fail_on_second_batch)
        sender.deliver(create_messages_df(spark))
    assert (
        0 < sender.ledger.read().count() < len(list(sent.iterdir())) < len(MESSAGE_IDS)
    )

    sender.deliver(create_messages_df(spark))
    assert Counter(path.stem for path in sent.iterdir()) == Counter(MESSAGE_IDS)
    assert to_multiset(sender.ledger.read(), "status") == {
        ("delivered",): len(MESSAGE_IDS)
    }


def enqueue_notes(outbox, run_date, reports):
    """Write one note to the outbox for each (company, report) pair."""
    notes_df = create_df(
        outbox.output.spark, "entity string, attachment binary", reports
    ).selectExpr(
        "*",
        *(
            f"'text' as {name}"
            for name in ("entry_type", "subject", "body", "attachment_name")
        ),
        "sha2(attachment, 256) as attachment_sha256",
        f"date '{run_date}' as run_date",
    )
    outbox.replace_days(notes_df)


def deliver_outbox(outbox, output_dir, **options):
    """Deliver the outbox with `MESSAGE_IDS` as the known companies and return all notes received so far."""
    spark = outbox.output.spark
    notes_df = outbox.read()
    companies_df = create_df(spark, "short_name string", zip(MESSAGE_IDS))
    companies_df = companies_df.selectExpr("*", "'Corporate' as entity_type")
    ledger = get_attempts_table(Output(spark, f"{output_dir}/ledger"))
    store = partial(DropFolder, f"{output_dir}/in")
    Courier(ledger, store, 2, **options).deliver(
        build_note_messages(notes_df, companies_df), notes_df
    )
    received = [
        json.loads(path.read_text()) for path in Path(output_dir, "in").rglob("*.json")
    ]
    return to_multiset(
        (note["entity"], base64.b64decode(note["attachment"])) for note in received
    )


def test_attachments_of_delivered_and_held_notes_are_not_reread(shuffling_spark, out):
    outbox = DatedArchive(Output(shuffling_spark, f"{out}/outbox"))
    old_reports = [("m0", b"old"), ("m1", b"old")]
    new_reports = [("m0", b"new"), ("m2", b"late")]
    enqueue_notes(
        outbox,
        AS_OF_DATE,
        [*old_reports, ("unknown", b"held"), ("m2", None), ("m3", b"")],
    )
    assert deliver_outbox(outbox, out) == to_multiset(old_reports)

    for path in Path(out, "outbox").rglob("part-*.parquet"):
        corrupt_columns(path, lambda _: ["attachment"])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        outbox.read().collect()
    enqueue_notes(outbox, AS_OF_DATE + timedelta(1), [*new_reports, old_reports[0]])
    assert deliver_outbox(outbox, out) == to_multiset(old_reports + new_reports)


def test_batches_send_matching_attachments_and_deduplicate_queued_notes(spark, out):
    outbox = DatedArchive(Output(spark, f"{out}/outbox"))
    reports = [(name, name.encode()) for name in MESSAGE_IDS]
    enqueue_notes(outbox, AS_OF_DATE, reports[:8])
    enqueue_notes(outbox, AS_OF_DATE + timedelta(1), reports[4:] + reports[-1:] * 50)
    assert deliver_outbox(outbox, out, wave_size=5) == to_multiset(reports)
    assert get_attempts_table(Output(spark, f"{out}/ledger")).read().count() == len(
        MESSAGE_IDS
    )


def test_small_status_lookup_does_not_shuffle_unrelated_attempts(
    spark, out, monkeypatch
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ledger = get_attempts_table(Output(spark, out))
    ledger.upsert(
        spark.range(20_000).selectExpr("concat('m', id) as message_id", "1 as attempt")
    )
    status_df = add_delivery_status(create_messages_df(spark), ledger)
    assert max(row_count for row_count, _ in collect_shuffle_stats(status_df)) == len(
        MESSAGE_IDS
    )
    assert to_multiset(status_df, "message_id", "attempts") == to_multiset(
        (message_id, 1) for message_id in MESSAGE_IDS
    )

    monkeypatch.setattr(delivery, "BROADCAST_IDS", len(MESSAGE_IDS) - 1)
    shuffled_df = add_delivery_status(create_messages_df(spark), ledger)
    assert max(
        row_count for row_count, _ in collect_shuffle_stats(shuffled_df)
    ) == 20_000 and to_multiset(shuffled_df) == to_multiset(status_df)


def test_status_lookup_shuffles_attempts_once(spark, out):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    ledger = get_attempts_table(Output(spark, out))
    for attempt, status in ((1, "failed"), (2, "held"), (2, "delivered")):
        attempt_exprs = (f"{attempt} as attempt", f"'{status}' as status")
        ledger.upsert(
            create_messages_df(spark).selectExpr("message_id", *attempt_exprs)
        )
    status_df = add_delivery_status(create_messages_df(spark), ledger)
    assert get_executed_plan(status_df).count("Exchange hashpartitioning") == 1
    assert to_multiset(status_df, "attempts", "status") == {
        (2, "delivered"): len(MESSAGE_IDS)
    }


def test_replay_reads_responses_once_and_only_when_messages_are_pending(spark, out):
    read_count = spark.sparkContext.accumulator(0)

    def make_response(message_id):
        read_count.add(1)
        return 0, "note", message_id, 1, 201, None

    schema = (
        "answer_id int, action string, target string, attempt_no int, status_code int"
    )
    responses_df = (
        spark.sparkContext.parallelize(MESSAGE_IDS, 1)
        .map(make_response)
        .toDF(f"{schema}, reason string")
    )
    sender = ReplaySender(get_attempts_table(Output(spark, out)), responses_df)
    for _ in range(2):
        sender.deliver(
            create_messages_df(spark).selectExpr("*", "message_id as entity")
        )
        assert read_count.value == len(MESSAGE_IDS)
    assert to_multiset(sender.ledger.read(), "status") == {
        ("delivered",): len(MESSAGE_IDS)
    }


def to_outbox_row(document):
    fields = ("entity", "entry_type", "subject", "body", "attachment_name")
    digest = hashlib.sha256(base64.b64decode(document["attachment"])).hexdigest()
    return *[document[name] for name in fields], digest


def test_queued_notes_and_changes_are_delivered_to_drop_folder_exactly_once(spark, out):
    data_dir = get_sample_data_dir("sf0.001")
    status_counts = to_multiset(
        store_outbox_delivery(spark, data_dir, out, connections=2), "status"
    )
    file_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(out, "store_inbox").rglob("*.json")
    }
    documents = [json.loads(path.read_text()) for path in file_mtimes]
    assert status_counts["delivered",] == len(documents)

    _, companies = run_sql(
        "select short_name from entities where entity_type = 'Corporate'", data_dir
    )
    empty_digests = (None, hashlib.sha256(b"").hexdigest())
    notes = {row[2:] for row in run_sql(get_sql_definition("proxy_notes"), data_dir)[1]}
    deliverable = [
        note
        for note in notes
        if note[:1] in companies and note[-1] not in empty_digests
    ]
    assert to_multiset(
        to_outbox_row(d) for d in documents if d["kind"] == "note"
    ) == to_multiset(deliverable)

    change_plan = run_sql(get_sql_definition("classification_change_plan"), data_dir)[1]
    changes = [d for d in documents if d["kind"] == "relationship"]
    inserts = to_multiset((row[3], row[6]) for row in change_plan if row[2] == "insert")
    assert to_multiset((d["parent_id"], d["child_id"]) for d in changes) == inserts
    assert {d.get("delete_edge_id") for d in changes} | {None} == {
        row[5] for row in change_plan
    }

    assert (
        to_multiset(
            store_outbox_delivery(spark, data_dir, out, connections=2), "status"
        )
        == status_counts
    )
    assert {
        p: p.stat().st_mtime_ns for p in Path(out, "store_inbox").rglob("*.json")
    } == file_mtimes


def test_proxy_delivery_report_matches_ledger(spark, tables, sent, out):
    manifest = {
        "kind": "proxy_manifest",
        "body_text": "MeetingID|ISIN\n1|I\n2|I\n3|unknown",
    }
    data_dir = tables(
        landed_files=[
            manifest,
            {"kind": "proxy_report", "file_name": "1_.pdf", "attachment": b"x"},
        ],
        market_daily=records(
            "ticker", "A", "B", company_id="c", exch_code="US", id_isin="I"
        ),
        entities=[{"short_name": "A", "entity_type": "Corporate"}],
    )
    options = {"connect": make_recording_store(sent), "connections": 1}
    assert store_outbox_delivery(
        spark, data_dir, out, since="2024-03-24", **options
    ).isEmpty()
    store_outbox_delivery(spark, data_dir, out, since="2024-03-23", **options)
    assert to_multiset(
        proxy_delivery_report(spark, data_dir, out), "attempts", "successes", "status"
    ) == to_multiset([(2, 1, "delivered"), (2, 0, "all_failed"), (0, 0, "no_ticker")])


def write_tables_with_reports(tables, *contents):
    manifest = {"kind": "proxy_manifest", "body_text": "MeetingID|ISIN\n1|I"}
    reports = records(
        "attachment", *zip(contents), kind="proxy_report", file_name="1_.pdf"
    )
    return tables(
        landed_files=[manifest, *reports],
        market_daily=records(
            "ticker", "A", company_id="c", exch_code="US", id_isin="I"
        ),
        entities=[{"short_name": "A", "entity_type": "Corporate"}],
    )


def test_corrected_report_is_sent_once_and_duplicate_is_skipped(spark, tables, out):
    for contents in ([b"draft"], [b"draft", b"final"], [b"draft", b"final", b"final"]):
        data_dir = write_tables_with_reports(tables, *contents)
        proxy_notes(spark, data_dir, out)
        store_outbox_delivery(spark, data_dir, out, connections=1)
    received = [
        json.loads(path.read_text())
        for path in Path(out, "store_inbox").rglob("*.json")
    ]
    assert sorted(base64.b64decode(note["attachment"]) for note in received) == [
        b"draft",
        b"final",
    ]


def refusing_store():
    class FakeStore:
        def receipt(self, message_id):
            return None

        def send(self, message):
            return StoreResponse(403, "forbidden")

    return FakeStore()


def test_note_at_rejection_limit_is_reported_without_reading_attachment(
    spark, tables, out
):
    data_dir = write_tables_with_reports(tables, b"x")
    options = {"connect": refusing_store, "most_refusals": 1}
    first_run_df = store_outbox_delivery(spark, data_dir, out, connections=1, **options)
    assert to_multiset(first_run_df, "attempts", "status", "status_code") == {
        (1, "failed", 403): 1
    }
    for path in Path(out, "proxy_notes").rglob("part-*.parquet"):
        corrupt_columns(path, lambda _: ["attachment"])
    assert to_multiset(
        store_outbox_delivery(spark, data_dir, out, connections=1, **options)
    ) == to_multiset(first_run_df)
