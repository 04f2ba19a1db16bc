from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_multiset,
    make_listing_tables,
    position,
    records,
    get_sample_data_dir,
)
from tickerloom.models import peer_groups
from tickerloom.models.peer_groups import fit_peer_groups
from tickerloom.plans.desk import Desk
from tickerloom.plans.market.issuers import sector_imputation
from tickerloom.plans.market.screening import (
    MULTIPLE_INPUTS,
    PEER_METRICS,
    fair_multiple_model,
    valuation_peer_groups,
    valuation_view,
)
from tickerloom.plans.reconciliation.repairs import unmapped_symbol_matching
from tickerloom.sinks.output import Output


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def metrics(data_dir, columns):
    valuation_pdf = pq.read_table(f"{data_dir}/valuation.parquet").to_pandas()
    return valuation_pdf.set_index("short_name")[list(columns)].astype(float)


def make_valuation_rows(columns, rows):
    return [
        {n: v if v is None else Decimal(v) for n, v in zip(columns, row)}
        for row in rows
    ]


def test_fair_multiple_matches_numpy_least_squares(spark, rough_data, out):
    data = metrics(rough_data, [*MULTIPLE_INPUTS, "pe_ntm"]).assign(one=1.0)
    features = [*MULTIPLE_INPUTS, "one"]
    train = data.dropna()
    coefficients = np.linalg.lstsq(train[features], train.pe_ntm)[0]
    fair_pe = data[features] @ coefficients

    actual = (
        fair_multiple_model(spark, rough_data, out).toPandas().set_index("short_name")
    )
    actual = actual.loc[data.index]
    assert set(actual.index[actual.trained_on]) == set(train.index)
    np.testing.assert_allclose(actual.fair_pe, fair_pe, rtol=1e-9)
    np.testing.assert_allclose(
        actual.richness, (data.pe_ntm / fair_pe).where(fair_pe > 0), rtol=1e-9
    )
    model = Output(spark, f"{out}/fair_multiple_model").current().facts["model"]
    np.testing.assert_allclose(
        [*model["slopes"].values(), model["intercept"]], coefficients
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(n, n * n, n % 3, 7, n) for n in range(20)],
        [(n, n * n, n % 3, 3 * n + n * n, n) for n in range(20)],
        [(1, 2, 3, 4, 5), (2, 1, 5, 3, None)],
    ],
    ids=["constant", "collinear", "too few rows"],
)
def test_fair_multiple_is_null_for_rank_deficient_features(spark, tables, rows):
    data_dir = tables(valuation=make_valuation_rows([*MULTIPLE_INPUTS, "pe_ntm"], rows))
    assert to_multiset(fair_multiple_model(spark, data_dir), "fair_pe", "richness") == {
        (None, None): len(rows)
    }


def reference_clustering_cost(points, num_clusters=6):
    costs = []
    for seed in range(40):
        centroids = np.random.default_rng(seed).choice(
            points, num_clusters, replace=False
        )
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == g].mean(axis=0) for g in np.unique(labels)]
            )
        costs.append(((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum())
    return min(costs)


def assert_good_peer_groups(spark, data_dir):
    raw = metrics(data_dir, PEER_METRICS).dropna()
    points = ((raw - raw.mean()) / raw.std(ddof=0)).fillna(0)
    actual = (
        valuation_peer_groups(spark, data_dir)
        .toPandas()
        .set_index("short_name")
        .dropna()
    )
    assert set(actual.index) == set(points.index)
    actual = actual.loc[points.index]
    assert set(actual.peer_group) <= set(range(6))

    centroids = points.groupby(actual.peer_group).mean()
    assigned_distance = np.linalg.norm(
        points.values - centroids.loc[actual.peer_group].values, axis=1
    )
    nearest_distance = np.linalg.norm(
        points.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    np.testing.assert_allclose(actual.distance, assigned_distance, atol=1e-9)
    assert (assigned_distance <= nearest_distance + 1e-9).mean() >= 0.98
    assert (assigned_distance**2).sum() <= 1.25 * reference_clustering_cost(
        points.values
    ) + 1e-12


def test_peer_groups_converge_to_compact_clusters(spark, rough_data):
    assert_good_peer_groups(spark, rough_data)


@pytest.mark.parametrize(
    "rows",
    [
        [(n % 7, n % 11, n % 13) for n in range(200)] + [(10**4,) * 3],
        [(1, 5, 1)] * 9 + [(2, 5, 1), (None, 5, 1)],
    ],
    ids=["far outlier", "two distinct points"],
)
def test_peer_groups_handle_outliers_and_degenerate_input(spark, tables, rows):
    assert_good_peer_groups(
        spark, tables(valuation=make_valuation_rows(PEER_METRICS, rows))
    )


def test_seeding_grid_respects_cell_limit(spark, rough_data, monkeypatch):
    cell_counts = []
    original_cluster_cells = peer_groups._cluster_cells

    def spy_cluster_cells(cells, *args):
        cell_counts.append(len(cells))
        return original_cluster_cells(cells, *args)

    monkeypatch.setattr(peer_groups, "MOST_CELLS", 100)
    monkeypatch.setattr(peer_groups, "_cluster_cells", spy_cluster_cells)
    assert_good_peer_groups(spark, rough_data)
    assert max(cell_counts) <= 100


def test_peer_groups_do_not_depend_on_partitioning(spark, rough_data):
    df = Desk(spark, rough_data)["valuation"]
    first_model, second_model = (
        fit_peer_groups(train_df, PEER_METRICS, 6)
        for train_df in (df, df.repartition(7))
    )
    columns = ("short_name", "peer_group")
    assert to_multiset(first_model.assign(df), *columns) == to_multiset(
        second_model.assign(df), *columns
    )


def test_sector_model_beats_majority_baseline_and_scores_unlabelled_listings(
    spark, tables, out
):
    data_dir = get_sample_data_dir("sf0.01")
    predictions = sector_imputation(spark, data_dir, out).collect()
    test_rows = [row for row in predictions if row.split_name == "test"]
    accuracy = np.mean([row.predicted_sector == row.known_sector for row in test_rows])
    baseline_accuracy = max(
        Counter(row.known_sector for row in test_rows).values()
    ) / len(test_rows)
    assert len(test_rows) >= 100 and accuracy >= baseline_accuracy + 0.3
    assert all(row.predicted_sector and 0 <= row.confidence <= 1 for row in predictions)
    metadata = Output(spark, f"{out}/sector_imputation").current().facts
    assert metadata["test_accuracy"] == pytest.approx(accuracy)

    unlabelled = [
        row | {"gics_sector_name": None}
        for row in read_table_rows(data_dir, "market_daily")
    ]
    rescored_df = sector_imputation(
        spark, tables(market_daily=unlabelled), out, reuse_model=True
    )
    expected = to_multiset((row.global_id, row.predicted_sector) for row in predictions)
    assert to_multiset(rescored_df, "global_id", "predicted_sector") == expected


def test_sector_model_handles_single_class_and_empty_training_set(spark, tables):
    unlabelled = {"global_id": "b"}
    labelled = {"global_id": "a", "gics_sector_name": "Oil"}
    single_class_df = sector_imputation(
        spark, tables(market_daily=[unlabelled, labelled])
    )
    assert to_multiset(single_class_df, "predicted_sector", "confidence") == {
        ("OIL", 1.0): 2
    }
    untrained_df = sector_imputation(
        spark, tables(market_daily=[unlabelled, labelled | {"company_id": "15"}])
    )
    assert to_multiset(untrained_df) == to_multiset(
        [("A", "test", "OIL", None, None), ("B", "unlabelled", None, None, None)]
    )


@pytest.mark.parametrize("hidden_clue", [None, "client_security_id"])
def test_symbol_matching_recovers_held_out_map_entries(
    spark, tables, rough_data, hidden_clue
):
    entries = read_table_rows(get_sample_data_dir("sf0.01"), "symbol_map")
    symbols = [f"{e['map_type']}{e['map_symbol']}".upper().rstrip() for e in entries]
    held_out = set(sorted(set(symbols))[::3])
    ground_truth = {
        (s, str(e["global_id"]).upper().rstrip()) for s, e in zip(symbols, entries)
    }
    data_dir = tables(
        holdings=read_table_rows(rough_data, "holdings"),
        market_daily=[
            row | {hidden_clue: None}
            for row in read_table_rows(rough_data, "market_daily")
        ],
        symbol_map=[
            entry for symbol, entry in zip(symbols, entries) if symbol not in held_out
        ],
    )
    held_out_rows = [
        r
        for r in unmapped_symbol_matching(spark, data_dir).collect()
        if r[0] in held_out
    ]
    proposed = [
        (row.security_symbol, row.global_id) for row in held_out_rows if row.global_id
    ]
    num_correct = sum(pair in ground_truth for pair in proposed)
    assert len(held_out_rows) > 100
    assert num_correct >= 0.95 * len(proposed) and num_correct >= 0.85 * len(
        held_out_rows
    )


def test_symbol_matching_maps_option_to_its_underlying(spark, tables):
    listing_tables = make_listing_tables(*"ABCDEFGH")
    acme = {"global_id": "GX", "company_name": "ACME INC"}
    data_dir = tables(
        holdings=[
            *[position(f"csus{ticker}") for ticker in "ABCDEFGH"],
            position("ptusX     2401", security_name="Put Acme, Inc."),
        ],
        symbol_map=listing_tables["symbol_map"],
        market_daily=[*listing_tables["market_daily"], acme],
    )
    proposals = to_multiset(
        unmapped_symbol_matching(spark, data_dir).drop("confidence")
    )
    assert proposals == to_multiset([("PTUSX     2401", "CSUS", "X", "GX", "name")])


def test_symbol_matching_resolves_dual_listing_by_country_despite_identifier_variants(
    spark, tables
):
    listing_tables = make_listing_tables(*"ABCDEFGH")
    dual_listings = records(
        "global_id exch_code",
        ("G1", "US"),
        ("G2", "LN"),
        ticker="X",
        company_id="x",
        id_cusip="9",
    )
    mistyped = [position("csusOTHER", cusip=cusip) for cusip in "009"]
    data_dir = tables(
        holdings=[
            *map(position, [*(f"csus{t}" for t in "ABCDEFGHX"), "cslnX"]),
            *mistyped,
        ],
        symbol_map=listing_tables["symbol_map"],
        market_daily=listing_tables["market_daily"] + dual_listings,
    )
    assert to_multiset(
        unmapped_symbol_matching(spark, data_dir), "security_symbol", "global_id"
    ) == to_multiset([("CSUSX", "G1"), ("CSLNX", "G2"), ("CSUSOTHER", "G1")])


def test_symbol_matching_proposes_nothing_without_training_data(spark, tables):
    data_dir = tables(
        holdings=[position("csusA")],
        market_daily=make_listing_tables("A")["market_daily"],
    )
    assert to_multiset(unmapped_symbol_matching(spark, data_dir)) == {
        ("CSUSA", "CSUS", "A", None, None, None): 1
    }


def test_valuation_view_is_queryable_from_sql(spark, tables):
    valuation_view(
        spark,
        tables(valuation=make_valuation_rows(["pe_ntm"], [("-2.345",)])),
        view_name="shown",
    )
    assert to_multiset(spark.sql("select pe_ntm from shown")) == to_multiset(
        [(Decimal("-2.35"),)]
    )
