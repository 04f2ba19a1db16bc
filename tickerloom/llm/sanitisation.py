"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only built-in Spark functions.

The protected entities are the PII identifiers detected by `personal_data`. Masking one is not enough
if a co-occurring word, such as a rare surname, appears almost nowhere else. With p the fraction of
documents that contain a term or entity, a term t reveals an entity c if

    log p(c, t) / (p(c) p(t))  >=  disclosure * -log p(c),

that is, if their pointwise mutual information reaches that fraction of the entity's information
content. Such a term is replaced by its most specific generalisation that reveals no entity in the
document, or is redacted if there is none. A document counts as containing a generalisation if it
contains any term below it in the hierarchy.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import with_pushdown_barrier, evaluate_once
from tickerloom.llm import personal_data
from tickerloom.llm.expressions import wrap_in_struct, sorted_contains, text_hash_key
from tickerloom.operators.joins import anti_join, inner_join_many, semi_join, lookup
from tickerloom.operators.skipping import flag_bloom_matches
from tickerloom.scratch import materialise, materialise_counted

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_PLACEHOLDER = "[REDACTED]"
STEM_LENGTHS = (5, 3)
# Texts with more entities than this (entity-dense texts, e.g. directories) skip the full term-entity join.
CROWDED_ENTITIES = 32
# Absorbs floating-point error so that a term exactly at the threshold still meets it.
TOLERANCE_FACTOR = 1 + 1e-9

_PAIR_COLUMNS = ["entity", "reach", "term", "term_docs"]

# Maps a lower-case term to an array of its generalisations, most specific first; nulls are ignored.
Generaliser = Callable[[Column], Column]


def stems(term: Column) -> Column:
    """Generalise a term to successively shorter prefixes, which for a number are wider ranges."""
    return F.array(
        *[
            F.when(F.length(term) > n, F.concat(term.substr(1, n), F.lit("*")))
            for n in STEM_LENGTHS
        ]
    )


def make_taxonomy_generaliser(
    parents: Mapping[str, str], fallback: Generaliser = stems
) -> Generaliser:
    """Build a generaliser from a small, curated lower-case hierarchy, e.g. town, region, country."""

    def get_ancestors(term: str) -> list[str]:
        chain = [term]
        while chain[-1] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])
        return chain[1:]

    def generalise(term: Column) -> Column:
        ancestors_json = F.lit(
            json.dumps({child: get_ancestors(child) for child in parents})
        )
        ancestors = F.try_element_at(
            F.from_json(ancestors_json, "map<string, array<string>>"), term
        )
        return F.when(term.isin(list(parents)), ancestors).otherwise(fallback(term))

    return generalise


def _drop_nested_term_spans(spans: Column) -> Column:
    """Sort spans and drop term spans that are nested inside a PII span."""

    def prune(sorted_spans: Column) -> Column:
        def filter_spans(max_end: Callable[[Column], Column]) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["kind"].isin(*personal_data.PII_TYPES)
                | (span.end > max_end(i)),
            )

        return personal_data.with_max_span_end(sorted_spans, filter_spans)

    return evaluate_once(F.sort_array(spans), prune)


def _term_entity_cooccurrences(text_terms: DataFrame, held: DataFrame) -> DataFrame:
    """Join each text's terms to its entities (`held`), except entities far rarer than the term."""
    pairs = inner_join_many(text_terms, held, "key").filter(
        "term_docs <= reach * entity_docs"
    )
    return materialise(pairs.select(*_PAIR_COLUMNS, "key", "copies"))


@dataclass(frozen=True)
class Sanitiser:
    """Masks PII and generalises or redacts the terms that reveal it.

    `disclosure` is the minimum fraction of an entity's information a term must carry to reveal it.
    The two must also co-occur in at least `least_texts` distinct texts. The default of 1 is the
    conservative choice, since a name and its address often occur only once; higher values preserve
    rare but harmless words. `generalise` returns a term's generalisations: `stems` by default, or a
    function built by `make_taxonomy_generaliser`.
    """

    disclosure: float = 0.95
    least_texts: int = 1
    generalise: Generaliser = stems

    def __post_init__(self):
        if not 0 < self.disclosure <= 1:
            raise ValueError("disclosure must lie in (0, 1]")

    def _terms(self, text: Column) -> Column:
        """Explode a text into its distinct terms and their generalisations."""
        words = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))

        def add_generalisations(terms: Column) -> Column:
            return F.array_union(
                terms, F.flatten(F.transform(terms, lambda t: self.generalise(t)))
            )

        all_terms = evaluate_once(
            F.transform(words, lambda word: F.lower(word)), add_generalisations
        )
        return F.explode(all_terms).alias("term")

    def _entities_held(self, texts: DataFrame, corpus_size: int) -> DataFrame:
        """Return (key, entity, entity_docs, reach) for entities in at least `least_texts` texts.

        Entities that occur in exactly the same texts are revealed by the same terms, so they share
        one entity id. A term reveals an entity if its document frequency is at most `reach` times
        the number of documents in which they co-occur.
        """
        values = F.array_distinct(
            F.transform("spans", lambda s: F.concat(s["kind"], s["value"]))
        )
        mentions = texts.select("key", "copies", F.explode(values).alias("value"))
        entities = mentions.groupBy("value").agg(
            F.bit_xor(F.xxhash64("key")).alias("entity"),
            F.sum("copies").alias("entity_docs"),
            F.count("*").alias("texts"),
        )
        # An entity that occurs in every document has no information content for a term to disclose.
        informative = entities.filter(
            f"texts >= {self.least_texts} and entity_docs < {corpus_size}"
        )
        text_entities = lookup(mentions, informative, "value", "inner")
        reach = TOLERANCE_FACTOR * F.pow(
            corpus_size / F.col("entity_docs"), 1 - self.disclosure
        )
        return (
            text_entities.select("key", "entity", "entity_docs")
            .distinct()
            .withColumn("reach", reach)
        )

    def _rare_terms(
        self, docs: DataFrame, texts: DataFrame, held: DataFrame
    ) -> DataFrame:
        """Return each text's terms, except those too frequent to ever reveal one of its entities."""
        terms = self._terms(F.col("text"))
        term_counts = docs.select(terms).groupBy("term").count()
        doc_frequencies = term_counts.filter(F.col("count") >= self.least_texts).toDF(
            "term", "term_docs"
        )
        limits = held.groupBy("key").agg(
            F.count("*").alias("entities"),
            F.max("reach").alias("widest"),
            F.max(F.col("reach") * F.col("entity_docs")).alias("most"),
        )
        return (
            lookup(texts, limits, "key", "inner")
            .select(*limits.columns, "copies", terms)
            .transform(lookup, doc_frequencies, "term", "inner")
            .filter("term_docs <= most")
            .drop("most")
        )

    def _witnessed(self, cooccurrences: DataFrame) -> DataFrame:
        """Return (key, term) for the term-entity pairs that co-occur often enough to be revealing."""
        revealing_pairs = (
            cooccurrences.groupBy(_PAIR_COLUMNS)
            .agg(F.count("*").alias("texts"), F.sum("copies").alias("shared_docs"))
            .filter(f"texts >= {self.least_texts} and term_docs <= reach * shared_docs")
        )
        return semi_join(cooccurrences, revealing_pairs, ["entity", "term"]).select(
            "key", "term"
        )

    def _witnessed_in_crowds(
        self, dense_terms: DataFrame, held: DataFrame
    ) -> DataFrame:
        """Return (key, term) for terms that reveal an entity through entity-dense texts alone.

        An entity that occurs in exactly the same texts as a term is matched on a hash of their keys.
        Remaining terms with the same texts and document frequency are deduplicated before the join.
        """
        term_signatures = dense_terms.groupBy("term", "term_docs").agg(
            F.bit_xor(F.xxhash64("key")).alias("entity"),
            F.expr(
                "count(*) > 1 and term_docs <= max(widest) * sum(copies) as possible"
            ),
        )
        entity_limits = held.selectExpr(
            "entity", "reach * entity_docs as most"
        ).distinct()
        term_groups = lookup(
            term_signatures.filter("possible"), entity_limits, "entity"
        ).selectExpr(
            "term",
            "xxhash64(entity, term_docs) as kind",
            "term_docs <= nvl(most, 0) as has_twin",
        )
        text_terms = materialise(lookup(dense_terms, term_groups, "term", "inner"))
        unmatched = text_terms.filter("not has_twin").selectExpr(
            "key", "kind term", "term_docs", "copies"
        )
        revealing_groups = self._witnessed(
            _term_entity_cooccurrences(unmatched.distinct(), held)
        ).toDF("key", "kind")
        group_matches = semi_join(
            text_terms, revealing_groups, revealing_groups.columns
        )
        return (
            text_terms.filter("has_twin")
            .unionByName(group_matches)
            .select("key", "term")
        )

    def _revealing_by_several(
        self, recurring_terms: DataFrame, held: DataFrame
    ) -> DataFrame:
        """Return (key, term) for terms that reveal an entity across all texts where they co-occur.

        One revealed entity is enough to flag a term. Pairs from ordinary texts are therefore looked
        up in the entity-dense texts first, and only unresolved terms are checked against the dense
        texts' own entities.
        """
        is_dense = F.col("entities") > CROWDED_ENTITIES
        cooccurrences = _term_entity_cooccurrences(
            recurring_terms.filter(~is_dense), held
        )
        dense_terms, n_dense_terms = materialise_counted(
            recurring_terms.filter(is_dense)
        )
        if not n_dense_terms:
            return self._witnessed(cooccurrences)
        pairs = cooccurrences.select(_PAIR_COLUMNS).distinct()
        candidates = inner_join_many(
            pairs, dense_terms.select("term", "key", "copies"), "term"
        )
        cooccurrences = cooccurrences.unionByName(
            lookup(candidates, held, ["key", "entity"], "left_semi")
        )
        revealing = materialise(self._witnessed(cooccurrences))
        unresolved = semi_join(
            dense_terms, anti_join(dense_terms, revealing, revealing.columns), "term"
        )
        return revealing.union(self._witnessed_in_crowds(materialise(unresolved), held))

    def _revealing_terms(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return (key, revealing), with each text's sorted terms that reveal one of its entities."""
        text_entities = materialise(self._entities_held(texts, docs.count()))
        rare_terms = materialise(self._rare_terms(docs, texts, text_entities))
        multi_text_terms = self._revealing_by_several(
            rare_terms.filter("term_docs > copies"), text_entities
        )
        single_text_terms = rare_terms.filter(
            f"{self.least_texts} <= 1 and term_docs <= widest * copies"
        )
        revealing = multi_text_terms.union(single_text_terms.select("key", "term"))
        return revealing.groupBy("key").agg(
            F.sort_array(F.collect_set("term")).alias("revealing")
        )

    def _term_spans(self, text: Column, revealing: Column) -> Column:
        """Return a span for every occurrence of a text's revealing terms."""

        def is_revealing(term: Column) -> Column:
            return evaluate_once(term, lambda value: sorted_contains(revealing, value))

        def to_span(match: Column) -> Column:
            term = F.lower(match["value"])
            generalisations = F.array_compact(self.generalise(term))
            safe_term = F.get(
                F.filter(generalisations, lambda candidate: ~is_revealing(candidate)), 0
            )
            kind = F.when(safe_term.isNull(), "removed").otherwise("generalised")
            replacement = F.coalesce(safe_term, F.lit(REDACTION_PLACEHOLDER))
            return personal_data.make_span(
                match, len(personal_data.PII_TYPES), kind, term, replacement
            )

        matches = F.filter(
            personal_data.find_matches(text, TERM_PATTERN),
            lambda m: is_revealing(F.lower(m["value"])),
        )
        spans = F.when(revealing.isNotNull(), F.transform(matches, to_span))
        return spans.otherwise(personal_data.empty_spans())

    def _sanitised(self, docs: DataFrame) -> DataFrame:
        """Return (doc, spans, text). Only documents that contain PII are materialised or shuffled."""
        text = F.col("doc.text")
        pii_spans = with_pushdown_barrier(personal_data.find_pii_spans(text))
        docs_with_spans = wrap_in_struct(docs).select("doc", pii_spans.alias("spans"))
        pii_docs = materialise(
            docs_with_spans.filter("size(spans) > 0").withColumn(
                "key", text_hash_key(text)
            )
        )
        texts, n_texts = materialise_counted(
            pii_docs.groupBy("key").agg(
                F.count("*").alias("copies"),
                F.first(text).alias("text"),
                F.first("spans").alias("spans"),
            )
        )
        all_spans = F.concat("spans", self._term_spans(text, F.col("revealing")))
        sanitised_docs = (
            lookup(pii_docs, materialise(self._revealing_terms(docs, texts)), "key")
            .select(
                "doc",
                with_pushdown_barrier(_drop_nested_term_spans(all_spans)).alias(
                    "spans"
                ),
            )
            .withColumn("text", personal_data.rewrite(text, F.col("spans")))
        )
        # Identify PII-free documents with a Bloom filter, rescanning only its possible matches.
        flagged = flag_bloom_matches(
            wrap_in_struct(docs).withColumn("key", text_hash_key(text)),
            texts,
            "key",
            n_texts,
        )
        has_pii = F.when(
            F.col("may_match"), F.size(personal_data.find_pii_spans(text)) > 0
        )
        clean_docs = flagged.filter(~has_pii.eqNullSafe(True))
        return sanitised_docs.union(
            clean_docs.select("doc", personal_data.empty_spans(), text)
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `spans` and the `sanitised` text for each (doc_id, text) row.

        Spans are (kind, start, end, replacement), sorted by start and then by kind. Term spans have
        kind `generalised` or `removed`, and apply only in documents that contain the entity they
        reveal. Null and empty texts have no spans and are returned unchanged; long texts are not
        truncated. Ids are passed through, so they may be null or duplicated, and each duplicate row
        counts as a document. Extra columns are ignored, and empty input returns no rows.
        """
        span_fields = ("kind", "start", "end", "replacement")
        spans = F.transform(
            "spans", lambda span: F.struct(*[span[f].alias(f) for f in span_fields])
        )
        sanitised_docs = self._sanitised(docs.select("doc_id", "text"))
        return sanitised_docs.select(
            "doc.doc_id", spans.alias("spans"), F.col("text").alias("sanitised")
        )

    def rewrite(self, docs: DataFrame) -> DataFrame:
        """Return every row with `text` sanitised as in `report` and other columns unchanged.

        The exception is `n_chars`, if present, which is recomputed for modified texts.
        """
        updated_doc = F.col("doc").withField("text", F.col("text"))
        if "n_chars" in docs.columns:
            length = F.length("text").cast(docs.schema["n_chars"].dataType)
            updated_doc = updated_doc.withField("n_chars", length)
        doc = F.when(F.size("spans") > 0, updated_doc).otherwise(F.col("doc"))
        return self._sanitised(docs).select(doc.alias("doc")).select("doc.*")
