"""Test the export parsers against the standard library's JSON and XML parsers."""

import json
from datetime import timedelta
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from tests.support import LOAD_TIME, to_multiset, records, get_sample_data_dir
from tickerloom.plans.store.notes import note_ingest, note_search, note_threads
from tickerloom.sinks.output import Output

ENTITY_FIELDS = ("id", "short-name", "long-name", "entity-type")
VALID_ENTITY_XML = "<entity><id>1</id></entity>"

# (DTD declarations, <id> content) pairs covering well-formed and malformed XML entities.
ENTITY_DECLARATION_CASES = [
    ('<!ENTITY a "A &amp; B">', "&a;"),
    (
        '<!ENTITY a "x">',
        "&a;<![CDATA[&a;<!--]]>&a;<!-- &a; <![CDATA[ --><?note &a;?>&a;",
    ),
    ('<!ENTITY a "&#233;&#x1F600;&lt;&#38;#38;&#38;#60;">', "&a;&#38;a;"),
    ('<!ENTITY b "&a; and &c;"><!ENTITY a "&c;!"><!ENTITY c "$1\\">', "&b;"),
    ('<!-- <!ENTITY a "comment"> --><!ENTITY a "first"><!ENTITY a "second">', "&a;"),
    ('<!ENTITY lt "&#38;#60;"><!ENTITY é ""><!ENTITY b "]]">', "&lt;&é;&b;"),
    ('<!ENTITY a "<![CDATA[&b;]]>"><!ENTITY b "x">', "&a;&b;"),
    ('<!ENTITY unused "&unused;"><!ENTITY far SYSTEM "file:///made-up">', "fine"),
    ('<!ENTITY a "&b;"><!ENTITY b "&a;">', "&a;"),
    ('<!ENTITY a "&undeclared;">', "&a;"),
    ('<!ENTITY a "1 &#60; 2">', "&a;"),
]
BILLION_LAUGHS = "".join(
    '<!ENTITY l{} "{}">'.format(n + 1, f"&l{n};" * 10) for n in range(9)
)


def make_page_with_doctype(declarations, content):
    page = f"<entities><entity><id>{content}</id></entity></entities>"
    return {
        "kind": "entity_export",
        "body_text": f"<!DOCTYPE entities [{declarations}]>{page}",
    }


# Synthetic export pages, some deliberately malformed.
EDGE_CASE_PAGES = [
    *[make_page_with_doctype(*case) for case in ENTITY_DECLARATION_CASES],
    make_page_with_doctype(f'<!ENTITY l0 "ha">{BILLION_LAUGHS}', "&l9;"),
    *records(
        "file_name body_text",
        (
            "a.xml",
            "<entities><entity/><entity><id>007</id><alias/><alias> </alias></entity></entities>",
        ),
        (
            "b.xml",
            "<entities><entity><id> a &amp; <![CDATA[<b>]]> </id></entity></entities>",
        ),
        ("c.xml", f"<entities>{VALID_ENTITY_XML}"),
        ("d.xml", f"<entities>{VALID_ENTITY_XML}</entities>junk"),
        ("e.xml", f"<entities>{VALID_ENTITY_XML}</entities>" * 2),
        (
            "f.xml",
            f"<entities>{VALID_ENTITY_XML}<entity><id>a & b</id></entity></entities>",
        ),
        ("g.xml", None),
        ("h.xml", "<entities/>"),
        ("i.xml", f"<entities>{VALID_ENTITY_XML}</entities><other/>"),
        (
            "j.xml",
            f'<?xml version="1.0" encodin?><entities>{VALID_ENTITY_XML}</entities>',
        ),
        (
            "k.xml",
            "<?xml version='1.0'?><!-- a --><entities><!-- b --></entities>\n<!-- c -->",
        ),
        (
            "l.xml",
            f"<!-- a --><!DOCTYPE entities SYSTEM 'x>.dtd'><entities>{VALID_ENTITY_XML}</entities>",
        ),
        (
            "m.xml",
            """<!DOCTYPE entities [<!-- it's ] --><!ELEMENT id ANY><!ENTITY co "A]>">]>
            <entities><entity><id>&co; &amp;co;</id></entity></entities>""",
        ),
        (
            "n.xml",
            """<!DOCTYPE entities [<!ENTITY outside SYSTEM "file:///made-up">]>
            <entities><entity><id>&outside;</id></entity></entities>""",
        ),
        (
            "a.json",
            '{"entities": [null, {"id": ""}, {"id": "1e3", "aliases": ["x", null, "", "x"]}]}',
        ),
        ("b.json", '{"entities": [{"id": "1"}]} junk'),
        ("c.json", '{"entities": [{"id": "1"}, {"id":'),
        (
            "d.json",
            '{"meta": 1, "meta": 2, "entities": [{"id": "first", "id": "last"}]}',
        ),
        ("e.json", '{"entities": [{"id": "1"}]},{"complete": true}'),
        ("f.json", '{"entities": [{"id": "1"}]},"seal"]'),
        ("g.json", """{"entities": [{'id': "1"}]}"""),
        ("h.json", '{"entities": [{"id": "1"}], "unread": [NaN]}'),
        (
            "i.json",
            r"""{"entities": [{"long-name": "\"1\" -2\\", "id": 1.50, "aliases": [1E+3, -0, "7"]}],
                "page": 12345678901234567890.0}""",
        ),
        ("j.json", '{"entities": [{"id": 007}]}'),
        kind="entity_export",
    ),
    *records(
        "body_text",
        (
            """<relationships>
            <relationship><id>x</id><type id="1">Old</type></relationship>
            <relationship>
                <id>x</id><type> A &lt;<!-- c --> B </type><parent id=""/><child id=" 07"/>
            </relationship>
            <relationship><id/></relationship>
            </relationships>""",
        ),
        ("<relationships><relationship><id>x</id></relationship>",),
        (
            """<!DOCTYPE relationships [
                <!ENTITY quoted 'a "b" &amp; c'><!ENTITY end '<child id="&quoted;"/>'>
            ]><relationships>
                <relationship><id>y</id><parent id="&quoted;"/>&end;</relationship>
            </relationships>""",
        ),
        kind="relationship_export",
    ),
]


@pytest.fixture
def exports(tables):
    """Return a data directory of sample and edge-case exports, and its file rows in arrival order."""
    sample_tables = {
        name: pq.read_table(
            f"{get_sample_data_dir('sf0.01')}/{name}.parquet"
        ).to_pylist()
        for name in ("landed_files", "entities", "relationships")
    }
    data_dir = tables(
        **sample_tables
        | {"landed_files": EDGE_CASE_PAGES + sample_tables["landed_files"]}
    )
    files = pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist()
    return data_dir, sorted(
        files, key=lambda file: (file["received_at"], file["file_id"])
    )


def parse_page(file):
    try:
        if file["file_name"].endswith(".json"):
            page = json.loads(
                file["body_text"], parse_constant=int, parse_int=str, parse_float=str
            )
            return page["entities"]
        return list(ElementTree.fromstring(file["body_text"]))
    except (ValueError, TypeError, ElementTree.ParseError):
        return None


def expected_entities(files):
    for file in (file for file in files if file["kind"] == "entity_export"):
        for record_number, record in enumerate(parse_page(file) or [], 1):
            if isinstance(record, ElementTree.Element):
                aliases = [alias.text for alias in record.findall("alias")]
                record = {name: record.findtext(name) for name in ENTITY_FIELDS} | {
                    "aliases": aliases
                }
            if record and record.get("id"):
                fields = [record.get(name) or None for name in ENTITY_FIELDS]
                yield file["file_id"], record_number, *fields, [
                    a for a in record.get("aliases", []) if a
                ]


def expected_unreadable_files(files, kind):
    return to_multiset(
        (f["file_id"],) for f in files if f["kind"] == kind and parse_page(f) is None
    )


def expected_relationships(files):
    expected = {}
    for file in (file for file in files if file["kind"] == "relationship_export"):
        for edge in (edge for edge in parse_page(file) or [] if edge.findtext("id")):
            ids_by_tag = {element.tag: element.get("id") for element in edge}
            values = (
                *map(edge.findtext, ["id", "type"]),
                *map(ids_by_tag.get, ["type", "parent"]),
                edge.findtext("parent/short-name"),
                ids_by_tag.get("child"),
                *map(edge.findtext, ["child/name", "child/short-name"]),
            )
            expected[values[0]] = (
                *[value or None for value in values],
                file["file_id"],
            )
    return expected.values()


def make_note_file(*lines, **file_fields):
    text = "\n".join(
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    return {"kind": "note_export", "body_text": text, **file_fields}


def test_note_ingest_keeps_latest_version_and_quarantines_invalid_lines(
    spark, tables, out
):
    # The notes and invalid lines are synthetic.
    invalid_lines = [
        '{"id": "n", "subject": "cut',
        '{"id": 5}',
        '{"id": ""}',
        '[{"id": "n"}]',
    ]
    latest_file = make_note_file(
        {"id": "n", "subject": "b"}, "", {"id": "n", "submitted_at": "2024-03-01"}
    )
    older_file = make_note_file(
        {"id": "n", "subject": "a"},
        *invalid_lines,
        received_at=LOAD_TIME - timedelta(hours=1),
    )
    notes_df = note_ingest(spark, tables(landed_files=[latest_file, older_file]), out)
    assert to_multiset(notes_df) == to_multiset(
        [("n", None, [], None, None, None, None, None, 3)]
    )
    quarantine_df = Output(spark, f"{out}/note_ingest").read("quarantine")
    assert to_multiset(quarantine_df, "file_id", "line") == to_multiset(
        (2, line) for line in invalid_lines
    )


def test_note_search_and_threading(spark, tables):
    notes = records(
        "id parent_id entities submitter",
        ("top", None, ["A", "A", "B"], "ann"),
        ("reply", "top", ["A"], "ann"),
        ("orphan", "deleted", ["a"], "ann"),
        ("loop", "loop", ["A"], "bo"),
        ("into_loop", "loop", None, None),
    )
    data_dir = tables(landed_files=[make_note_file(*notes)])
    assert to_multiset(
        note_search(spark, data_dir, entity="A"), "note_id"
    ) == to_multiset([("top",)])
    with_replies_df = note_search(
        spark, data_dir, entity="A", submitter="ann", top_level_only=False
    )
    assert to_multiset(with_replies_df, "note_id") == to_multiset(
        [("top",), ("reply",)]
    )
    assert to_multiset(note_threads(spark, data_dir)) == to_multiset(
        [
            ("top", "top", 0, False, 2),
            ("reply", "top", 1, False, 2),
            ("orphan", "orphan", 0, True, 1),
            ("loop", None, None, None, None),
            ("into_loop", None, None, None, None),
        ]
    )
