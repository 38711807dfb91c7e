"""Test reports with no SQL equivalent against brute-force results or their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lapsemart.plans.dimensions_sql import CALENDAR
from lapsemart.reports import duplicates, sketches
from lapsemart.reports.incomes import income_outlier_clipping
from tests import brute_force
from tests.support import row_multiset, run_sql, read_source_rows, tuples, write_tables


def get_clients_with_stated_income(data_dir: str) -> list[dict]:
    clients = read_source_rows(data_dir, "dim_clients")
    return [
        row
        for row in clients
        if row["income"] is not None and not row["income_imputed"]
    ]


def trim_spaces(text: str | None) -> str:
    return (text or "").strip(" ")


def write_clients_with_incomes(tmp_path, incomes: dict[str | None, list]) -> str:
    rows = [
        (province, income) for province, values in incomes.items() for income in values
    ]
    clients = [
        (key, str(key), None, Decimal(income), province, False)
        for key, (province, income) in enumerate(rows)
    ]
    return write_tables(tmp_path, dim_clients=clients)


def test_near_duplicates(spark, any_dir):
    clients = get_clients_with_stated_income(any_dir)
    id_by_key = {client["client_key"]: client["client_id"] for client in clients}
    names = [
        (
            row["client_key"],
            (row["province"], row["income"]),
            trim_spaces(row["name"]).lower(),
        )
        for row in clients
        if row["province"] is not None and trim_spaces(row["name"])
    ]
    pairs = brute_force.close_pairs(names)
    expected = Counter(
        (a, b, id_by_key[a], id_by_key[b], distance) for a, b, distance in pairs
    )
    assert row_multiset(duplicates.near_duplicate_clients(spark, any_dir)) == expected


def test_linked_groups(spark, any_dir):
    edges = [
        (("client", row["client_id"]), ("policy", row["policy_id"]))
        for row in read_source_rows(any_dir, "raw_lapses")
        if trim_spaces(row["client_id"]) and trim_spaces(row["policy_id"])
    ]
    expected = Counter()
    for component in brute_force.components(edges):
        client_ids = sorted(
            node_id for node_type, node_id in component if node_type == "client"
        )
        expected.update(
            (client_id, client_ids[0], len(client_ids)) for client_id in client_ids
        )
    assert row_multiset(duplicates.linked_client_groups(spark, any_dir)) == expected


def assert_clipping_matches_brute_force(spark, data_dir: str) -> dict:
    clients = [
        client
        for client in get_clients_with_stated_income(data_dir)
        if client["income"] > 0
    ]
    incomes_by_province, clip_pass_by_key = defaultdict(dict), {}
    for client in clients:
        incomes_by_province[client["province"]][client["client_key"]] = client["income"]
    for incomes in incomes_by_province.values():
        clip_pass_by_key |= brute_force.clipping_passes(incomes)
    expected = Counter(
        (key, province, income, key in clip_pass_by_key, clip_pass_by_key.get(key))
        for province, incomes in incomes_by_province.items()
        for key, income in incomes.items()
    )
    assert row_multiset(income_outlier_clipping(spark, data_dir)) == expected
    return clip_pass_by_key


def test_outlier_clipping(spark, any_dir):
    assert_clipping_matches_brute_force(spark, any_dir)


def test_outlier_clipping_edge_cases(spark, tmp_path, as_on_a_cluster):
    incomes = {
        None: [100, 101] * 20 + [110, 200, 10**4, 10**11],
        "equal": ["0.10"] * 50,
        "too small": [100] * 28 + [10**9],
        "becomes too small": [100] * 28 + [200, 10**9],
        "exactly three deviations": [70] * 27 + [12345] * 3,
        "a cent apart": ["5000000.00"] * 99 + ["5000000.01"],
    }
    clip_pass_by_key = assert_clipping_matches_brute_force(
        spark, write_clients_with_incomes(tmp_path, incomes)
    )
    assert sorted(clip_pass_by_key.values()) == [1, 1, 1, 2, 3, 4]


def test_province_spellings(spark, tmp_path):
    counts = {"North": 18, "NORTH ": 2, "Nrth": 1, "nrth": 1, "Forth": 3, "Nroth": 1}
    counts |= {" ": 4, None: 1}
    data_dir = write_clients_with_incomes(
        tmp_path, {province: [1] * n for province, n in counts.items()}
    )
    assert sorted(tuples(duplicates.province_spelling_map(spark, data_dir))) == [
        ("Forth", 3, "Forth", "NONE"),
        ("NORTH ", 2, "North", "CASE"),
        ("North", 18, "North", "NONE"),
        ("Nroth", 1, "North", "TYPO"),
        ("Nrth", 1, "North", "TYPO"),
        ("nrth", 1, "North", "TYPO"),
    ]


def test_typos_are_resolved_transitively(spark, tmp_path):
    counts = {"Gauteng": 16, "Gauten": 8, "Gaute": 4, "Gatue": 2, "Gatu": 1}
    data_dir = write_clients_with_incomes(
        tmp_path, {province: [1] * n for province, n in counts.items()}
    )
    mapping_df = duplicates.province_spelling_map(spark, data_dir, dominance=2)
    assert row_multiset(mapping_df.select("usual_spelling")) == {("Gauteng",): 5}


def test_spellings_map_to_most_frequent_fuzzy_match(spark, any_dir):
    provinces = (
        client["province"] for client in read_source_rows(any_dir, "dim_clients")
    )
    counts = Counter(province for province in provinces if trim_spaces(province))
    frequency, canonical = Counter(), {}
    for count, province in sorted(
        (count, province) for province, count in counts.items()
    ):
        frequency[trim_spaces(province).lower()] += count
        canonical[trim_spaces(province).lower()] = province

    def resolve_spelling(name: str) -> str:
        candidates = (
            other for other in frequency if frequency[other] >= 10 * frequency[name]
        )
        transpositions = {
            name[:i] + name[i + 1] + name[i] + name[i + 2 :]
            for i in range(len(name) - 1)
        }
        matches = [
            n
            for n in candidates
            if n in transpositions or brute_force.edit_distance(name, n) == 1
        ]
        return (
            resolve_spelling(max(matches, key=lambda n: (frequency[n], canonical[n])))
            if matches
            else canonical[name]
        )

    mapping_df = duplicates.province_spelling_map(spark, any_dir).drop("fault")
    assert row_multiset(mapping_df) == Counter(
        (p, n, resolve_spelling(trim_spaces(p).lower())) for p, n in counts.items()
    )


def test_quartile_rank_error_is_within_half_a_percent(spark, any_dir):
    groups = defaultdict(list)
    for client in sorted(
        get_clients_with_stated_income(any_dir), key=lambda client: client["income"]
    ):
        groups["PROVINCE", client["province"]].append(client["income"])
        groups["NATIONAL", None].append(client["income"])
    rows = tuples(sketches.approx_income_quantiles(spark, any_dir))
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for scope, province, size, *quartiles in rows:
        incomes = groups[scope, province]
        assert size == len(incomes)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(1, math.floor((quantile - 0.005) * size))
            max_rank = min(size, math.ceil((quantile + 0.005) * size + 1))
            assert incomes[min_rank - 1] <= estimate <= incomes[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    exact_sql = f"""
        SELECT period, count(*), count(DISTINCT client_key), count(DISTINCT policy_id)
        FROM (
            SELECT *, unnest([strftime(full_date, '%Y-%m'), year::VARCHAR, 'ALL']) AS period
            FROM fct_lapses JOIN ({CALENDAR}) ON date_key = lapse_date_key
        )
        GROUP BY period
    """
    estimates = sorted(tuples(sketches.approx_distinct_lapsed_clients(spark, any_dir)))
    for estimate, exact in zip(
        estimates, sorted(tuples(run_sql(any_dir, exact_sql))), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_heavy_hitters_are_complete_and_within_error_bounds(spark, any_dir, tmp_path):
    repartitioned_df = spark.read.parquet(f"{any_dir}/raw_lapses.parquet").repartition(
        8
    )
    repartitioned_df.write.parquet(str(tmp_path / "raw_lapses.parquet"))
    lapses = read_source_rows(any_dir, "raw_lapses")
    counts = Counter(
        ("client", row["client_id"]) for row in lapses if row["client_id"] is not None
    )
    codes = (row["product_code"] for row in lapses if row["product_code"] is not None)
    counts.update(("product", trim_spaces(code).upper()) for code in codes)

    rows = tuples(sketches.approx_heavy_lapse_keys(spark, str(tmp_path)))
    assert {key for key, n in counts.items() if n > 0.01 * len(lapses)} <= {
        row[:2] for row in rows
    }
    for key_type, value, estimate, total_rows in rows:
        assert total_rows == len(lapses)
        assert counts[key_type, value] >= 0.005 * total_rows
        assert abs(estimate - counts[key_type, value]) <= 0.005 * total_rows
