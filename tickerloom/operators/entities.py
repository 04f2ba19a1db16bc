"""Operators on the research store's entities and relationships. Names are matched exactly."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import coalesce_zero
from tickerloom.functions.text import null_to_empty
from tickerloom.operators.joins import anti_join, semi_join, left_join_many, lookup
from tickerloom.operators.ordering import next_sequence_number, with_row_numbers

COMPANY_TYPE = "Corporate"
ANALYST_TYPE = "Contact"

# Short name markers for acquired, private and delisted companies, keyed by market status.
INACTIVE_MARKERS = {"ACQU": "_ACQRD", "PRIV": "_PRVT", "DLST": "_DLST"}

ENTITY_FIELDS = ("short_name", "long_name", "entity_type", "aliases")


def filter_entities(entities: DataFrame, entity_type: str) -> DataFrame:
    return entities.filter(F.col("entity_type") == entity_type)


def filter_relationships(
    edges: DataFrame,
    types: Sequence[str] = (),
    type_contains: str | None = None,
    parent: str | None = None,
    match_any: bool = False,
) -> DataFrame:
    """Filter edges by type, type substring and parent. All given filters apply unless `match_any`."""
    conditions = [F.col("rel_type").isin(*types)] if types else []
    if type_contains is not None:
        conditions.append(F.col("rel_type").contains(type_contains))
    if parent is not None:
        conditions.append(F.col("parent_short_name") == parent)
    combine = operator.or_ if match_any else operator.and_
    return edges.filter(reduce(combine, conditions)) if conditions else edges


def filter_active_companies(
    entities: DataFrame, skip_tickers: DataFrame, ticker: Column
) -> DataFrame:
    """Return companies whose `ticker` has no inactive marker and is not in `skip_tickers`."""
    companies = filter_entities(entities, COMPANY_TYPE).withColumn("ticker", ticker)
    active = companies.filter(
        ~F.col("ticker").rlike("|".join(INACTIVE_MARKERS.values()))
    )
    return anti_join(active, skip_tickers, "ticker")


def build_name_index(entities: DataFrame, *name_cols: str | Column) -> DataFrame:
    """Return the entity id for each name, resolving duplicates by the highest `seq`."""
    return entities.groupBy(*name_cols).agg(
        F.max_by("entity_id", "seq").alias("entity_id")
    )


def build_active_ticker_index(
    entities: DataFrame, skip_tickers: DataFrame
) -> DataFrame:
    """Return (ticker, entity_id) for active companies, keyed by upper-cased short name."""
    return build_name_index(
        filter_active_companies(entities, skip_tickers, F.upper("short_name")), "ticker"
    )


def explode_aliases(entities: DataFrame) -> DataFrame:
    """Return one row per entity and distinct alias, with the alias in `id_value`."""
    return entities.withColumn("id_value", F.explode(F.array_distinct("aliases")))


def lookup_by_alias(identifiers: DataFrame, entities: DataFrame) -> DataFrame:
    """Left join each `id_value` to the entities that have it as an alias, with a match count."""
    aliases = explode_aliases(entities).select("id_value", "entity_id", "short_name")
    with_counts = lookup(identifiers, aliases.groupBy("id_value").count(), "id_value")
    return left_join_many(with_counts, aliases, "id_value").select(
        *identifiers.columns,
        "entity_id",
        "short_name",
        coalesce_zero("count").alias("matches"),
    )


def _outgoing_edges(entities: DataFrame, edges: DataFrame) -> DataFrame:
    edge = F.struct("seq", null_to_empty("rel_type").alias("rel_type"), "child_id")
    outgoing = edges.select(
        F.col("parent_id").alias("entity_id"), "seq", edge.alias("edge")
    )
    return semi_join(outgoing, entities, "entity_id")


def _edge_list_columns() -> list[Column]:
    return [
        coalesce_zero(F.array_size("edges")).cast("bigint").alias("edge_count"),
        F.coalesce("edges.rel_type", F.array()).alias("rel_types"),
        F.coalesce("edges.child_id", F.array()).alias("child_ids"),
    ]


def expand_entities(entities: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every entity with its outgoing edges collected into arrays ordered by `seq`.

    A high-degree entity's arrays must fit in one row, and therefore in one task. `paginate_edges`
    has no such limit.
    """
    outgoing = _outgoing_edges(entities, edges).groupBy("entity_id")
    edge_lists = outgoing.agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    expanded = entities.join(edge_lists, "entity_id", "left")
    return expanded.select(
        "entity_id", "short_name", "entity_type", *_edge_list_columns()
    )


def paginate_edges(entities: DataFrame, edges: DataFrame, per_page: int) -> DataFrame:
    """Like `expand_entities`, but split the arrays into numbered pages of up to `per_page` edges."""
    numbered = with_row_numbers(
        _outgoing_edges(entities, edges), ["entity_id", "seq"], "place"
    )
    start_offsets = numbered.groupBy("entity_id").agg(F.min("place").alias("start"))
    pages = (
        lookup(numbered, start_offsets, "entity_id", "inner")
        .groupBy("entity_id", _page_no(F.expr("place - start"), per_page))
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    return (
        left_join_many(entities, pages, "entity_id")
        .fillna({"page_no": 1})
        .select(
            "entity_id", "page_no", "short_name", "entity_type", *_edge_list_columns()
        )
    )


def _page_no(row_index: Column, per_page: int) -> Column:
    if per_page < 1:
        raise ValueError(f"a page must hold at least one row, not {per_page}")
    return (F.call_function("div", row_index, F.lit(per_page)) + 1).alias("page_no")


def paginate_entities(entities: DataFrame, per_page: int) -> DataFrame:
    """Paginate entities by id, adding a 1-based page number and position within the page."""
    columns = ["entity_id", "short_name", "long_name"]
    row_index = F.col("place")
    return with_row_numbers(entities.select(columns), ["entity_id"], "place").select(
        _page_no(row_index, per_page),
        (row_index % per_page + 1).cast("int").alias("position_no"),
        *columns,
    )


def upsert_records(
    stored: DataFrame, incoming: DataFrame, key: str, replaced: DataFrame | None = None
) -> DataFrame:
    """Upsert one entity or edge per id, adding `action`. New records are appended in id order.

    Passing `replaced`, the stored records whose id is in `incoming`, saves two scans.
    """
    existing = stored if replaced is None else replaced
    incoming = incoming.select([name for name in stored.columns if name != "seq"])
    new_records = incoming.join(existing, key, "left_anti")
    unchanged = stored.join(incoming, key, "left_anti")
    updated = incoming.join(existing.select(key, "seq"), key)
    inserted = with_row_numbers(
        new_records, [key], "seq", start=next_sequence_number(stored, "seq")
    )
    return (
        unchanged.withColumn("action", F.lit("kept"))
        .unionByName(updated.withColumn("action", F.lit("updated")))
        .unionByName(inserted.withColumn("action", F.lit("inserted")))
    )


def has_unique_ids(records: DataFrame, key: str) -> bool:
    """Return whether `key` is non-null and unique across all records."""
    return records.agg(F.count("*") == F.count_distinct(key)).first()[0]


def record_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the ids whose record was `inserted`, `updated` or `deleted` between two versions."""
    record = F.struct(*before.columns)
    old = before.select(key, record.alias("old"))
    new = after.select(key, record.alias("new"))
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    changed = old.join(new, key, "full").filter("old is distinct from new")
    return changed.select(key, change_type.otherwise("updated").alias("change"))


def explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one `entity_id` row per endpoint of each edge; a self-loop yields a single row."""
    return edges.selectExpr(
        "explode(array_distinct(array(parent_id, child_id))) as entity_id"
    )
