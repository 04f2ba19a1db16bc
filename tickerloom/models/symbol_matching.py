"""Record linkage between accounting symbols and market listings, trained on the symbol map.

Each symbol variant is blocked on every match field and every pair of fields, with and without its
country. A blocking key that matches one company yields all of that company's listings as
candidates; one that matches several yields the listing with the lowest id, flagged as ambiguous.
A logistic regression, fitted on the symbols that are already mapped, then scores each candidate
pair by its agreement on all match fields.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.symbols import is_option, underlying_stock_symbol
from tickerloom.functions.text import fold, normalise_non_empty, empty_to_null
from tickerloom.operators.joins import inner_join_many, lookup
from tickerloom.operators.picks import first_per_key
from tickerloom.operators.securities import (
    is_security,
    join_symbol_map,
    build_symbol_map_entries,
)
from tickerloom.scratch import materialise

# SQL expressions for each match field, as (accounting system, market feed).
MATCH_FIELDS = {
    "cusip": ("cusip", "id_cusip"),
    "cusip_in_isin": ("cusip", "substring(id_isin, 3, 9)"),
    "name": ("security_name", "company_name"),
    "client_id": ("stock", "client_security_id"),
    "ticker": ("substring(stock, 5)", "ticker"),
    "country": ("substring(stock, 3, 2)", "exch_code"),
}
FEATURES = (*MATCH_FIELDS, "unambiguous")

# The prefix that the accounting system puts before the company name in an option's name.
OPTION_PREFIX_PATTERN = r"(?i)\A((otc|call|put|option) )+"

# About one in this many mapped symbols is held out from training to evaluate the model.
HOLDOUT_MODULUS = 5
L2_PENALTY = 1.0
NEWTON_ITERATIONS = 25


def _normalise_match_field(expression: str) -> Column:
    return empty_to_null(F.translate(F.upper(F.expr(expression)), " .,", ""))


def _with_match_fields(
    df: DataFrame, keys: list[str], source_index: int, output_col: str
) -> DataFrame:
    """Return the distinct combinations of `keys` and the array of normalised match fields."""
    fields = F.array(
        *[
            _normalise_match_field(sources[source_index])
            for sources in MATCH_FIELDS.values()
        ]
    )
    return df.select(*keys, fields.alias(output_col)).distinct()


def _blocking_keys(fields_col: str) -> Column:
    *identifier_indices, country_index = range(len(MATCH_FIELDS))
    combos = [
        indices for size in (1, 2) for indices in combinations(identifier_indices, size)
    ]
    combos += [(*indices, country_index) for indices in combos]
    key_exprs = [
        " || ".join(f"':{i}:' || {fields_col}[{i}]" for i in indices)
        for indices in combos
    ]
    non_null_keys = F.array_compact(F.expr(f"array({', '.join(key_exprs)})"))
    return F.explode(F.transform(non_null_keys, lambda key: F.xxhash64(key)))


def extract_symbol_match_fields(holdings: DataFrame) -> DataFrame:
    """Return match fields for each variant of a held `symbol_key`. Options use their underlying."""
    name = F.col("security_name")
    underlying_name = F.when(
        is_option("symbol_key"), F.regexp_replace(name, OPTION_PREFIX_PATTERN, "")
    )
    variants = (
        holdings.filter(is_security())
        .select(fold("security_symbol").alias("symbol_key"), "cusip", name)
        .distinct()
        .withColumns(
            {
                "stock": underlying_stock_symbol("symbol_key"),
                "security_name": underlying_name.otherwise(name),
            }
        )
    )
    return _with_match_fields(variants, ["symbol_key"], 0, "ours")


def _find_candidate_listings(variants: DataFrame, listings: DataFrame) -> DataFrame:
    """Return (symbol_key, global_id, unambiguous) for the candidate listings found by blocking."""
    unique_company = F.when(
        F.min("company") == F.max("company"), F.min("company")
    ).alias("company")
    blocking_index = (
        listings.withColumn("key", _blocking_keys("theirs"))
        .groupBy("key")
        .agg(unique_company, F.min("global_id").alias("global_id"))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so a broadcast is unsafe.
    symbol_blocks = variants.select(
        "symbol_key", _blocking_keys("ours").alias("key")
    ).hint("merge")
    matches = materialise(
        lookup(symbol_blocks, blocking_index, "key", "inner").drop("key").distinct()
    )
    company_listings = inner_join_many(
        matches.select("symbol_key", "company").distinct(),
        listings.select("company", "global_id").distinct(),
        "company",
    )
    candidates = matches.unionByName(company_listings).groupBy(
        "symbol_key", "global_id"
    )
    return candidates.agg(F.bool_or(F.isnotnull("company")).alias("unambiguous"))


def build_candidate_pairs(variants: DataFrame, market: DataFrame) -> DataFrame:
    """Return (symbol_key, global_id, agreement), with one agreement value per entry in `FEATURES`.

    A field scores 1 if any symbol and listing variants agree on it, -1 if they all differ, and 0 if
    it is missing.
    """
    company = F.coalesce(
        normalise_non_empty("company_id"), F.concat(F.lit("listing "), "global_id")
    )
    valid_market = market.filter("global_id is not null").withColumn(
        "global_id", fold("global_id")
    )
    valid_market = valid_market.withColumn("company", company)
    listings = materialise(
        _with_match_fields(valid_market, ["global_id", "company"], 1, "theirs")
    )
    pairs = (
        _find_candidate_listings(variants, listings)
        .transform(inner_join_many, variants, "symbol_key")
        .transform(inner_join_many, listings, "global_id")
    )
    predicates = [
        *(f"ours[{i}] = theirs[{i}]" for i in range(len(MATCH_FIELDS))),
        "unambiguous",
    ]
    agreement = F.array(
        *[F.expr(f"coalesce(max(int({pred})) * 2 - 1, 0)") for pred in predicates]
    )
    return pairs.groupBy("symbol_key", "global_id").agg(agreement.alias("agreement"))


def fit_weights(labelled: DataFrame) -> list[float] | None:
    """Fit logistic regression weights and an intercept from counts per agreement pattern."""
    counts = labelled.groupBy("agreement").agg(F.count("*"), F.count_if("in_map"))
    patterns = sorted(counts.collect())
    if not patterns:
        return None
    agreement, pair_counts, match_counts = map(np.array, zip(*patterns))
    design = np.column_stack([agreement, np.ones(len(patterns))])
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_ITERATIONS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (match_counts - pair_counts * probs) - L2_PENALTY * weights
        )
        hessian = design.T * (pair_counts * probs * (1 - probs)) @ design
        weights += np.linalg.solve(
            hessian + L2_PENALTY * np.eye(len(weights)), gradient
        )
    return weights.tolist()


def _match_probability(weights: list[float] | None) -> Column:
    if weights is None:
        return F.lit(None).cast("double")
    *coefficients, intercept = weights
    terms = [F.col("agreement")[i] * coef for i, coef in enumerate(coefficients)]
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


@dataclass(frozen=True)
class MatchResult:
    """Proposals for the unmapped symbols, the fitted weights, and holdout metrics."""

    proposals: DataFrame
    weights: dict[str, float]
    held_out: dict[str, int]


def propose_map_entries(
    holdings: DataFrame, symbol_map: DataFrame, market: DataFrame, min_confidence: float
) -> MatchResult:
    """Propose the best-scoring listing for each unmapped symbol, or null below `min_confidence`."""
    variants = materialise(extract_symbol_match_fields(holdings))
    symbols = variants.select("symbol_key").distinct()
    labels = materialise(
        join_symbol_map(symbols, build_symbol_map_entries(symbol_map))
        .filter("map_global_id is not null")
        .selectExpr("symbol_key", "map_global_id as global_id", "true as in_map")
        .distinct()
    )
    is_holdout = F.pmod(F.xxhash64("symbol_key"), F.lit(HOLDOUT_MODULUS)) == 0
    split = F.when(is_holdout, "test").otherwise("train")
    splits = labels.select("symbol_key", split.alias("split")).distinct()
    pairs = lookup(build_candidate_pairs(variants, market), splits, "symbol_key")
    pairs = materialise(lookup(pairs, labels, ["symbol_key", "global_id"]))

    weights = fit_weights(pairs.filter("split = 'train'"))
    scored = pairs.withColumn("confidence", _match_probability(weights))
    confident = scored.filter(F.col("confidence") >= min_confidence)
    best_matches = first_per_key(
        confident, ["symbol_key"], [F.desc("confidence"), "global_id"]
    ).drop("split")

    test_predictions = splits.filter("split = 'test'").join(
        best_matches, "symbol_key", "left"
    )
    metrics = test_predictions.selectExpr(
        "count(*) as symbols",
        "count(global_id) as proposed",
        "count_if(in_map) as correct",
    )
    matched_fields = F.filter(
        F.lit(list(MATCH_FIELDS)), lambda _, i: F.get("agreement", i) == 1
    )
    proposals = (
        symbols.join(splits, "symbol_key", "left_anti")
        .join(best_matches, "symbol_key", "left")
        .withColumn("stock", underlying_stock_symbol("symbol_key"))
        .select(
            F.col("symbol_key").alias("security_symbol"),
            F.expr("left(stock, 4) as map_type"),
            F.expr("substring(stock, 5) as map_symbol"),
            "global_id",
            "confidence",
            empty_to_null(F.array_join(matched_fields, ",")).alias("evidence"),
        )
    )
    named_weights = dict(zip([*FEATURES, "intercept"], weights or []))
    return MatchResult(proposals, named_weights, metrics.first().asDict())
