"""Check stress scores and their derived reports against a brute-force game-tree search."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean, stdev

import pytest

from tapewatch.functions.noise import UNROLLED_ORDERS
from tapewatch.operators import stress as operators
from tapewatch.operators.books import captures_to_books, with_features, with_risk_score
from tapewatch.plans import stress
from tapewatch.sources.tables import BOOK_STATES, SCENARIOS
from tests.support import brute_force
from tests.support.expected import book_and_suspect, stressed_books
from tests.support.folders import (
    DataFolder,
    Rounded,
    assert_rows_equal,
    group_by,
    select_columns,
    collect_rows,
)
from tests.support.made_up import write_tables


def all_stress_rows(data):
    return [row for rows in stressed_books(data).values() for row in rows]


def sorted_risk_scores(rows):
    return sorted(row["risk_score"] for row in rows)


def scores_near_percentile(scores, quantile, relative_error):
    index = math.ceil(quantile * len(scores)) - 1
    rank_tolerance = int(1 + len(scores) * relative_error)
    return scores[max(0, index - rank_tolerance) : index + rank_tolerance + 1]


def test_risk_without_noise(data):
    expected = [
        {
            "book_id": row["book_id"],
            "risk_score": brute_force.minimax(
                *book_and_suspect(row), row["market_order_volume"]
            ),
        }
        for row in data.table("book_states")
    ]
    assert_rows_equal(data.run(stress.book_adversarial_risk), expected, "book_id")


def test_noise_placement(data):
    columns = (
        "book_id",
        "scenario_id",
        "noise_orders",
        "noise_prices",
        "best_bid",
        "best_ask",
        "orders_added",
    )
    assert_rows_equal(
        data.run(stress.perturb_books),
        select_columns(all_stress_rows(data), *columns),
        "book_id",
        "scenario_id",
    )


def test_risk_under_each_scenario(any_size):
    expected = select_columns(
        all_stress_rows(any_size),
        "book_id",
        "scenario_id",
        "risk_score",
        "market_volume",
        "noise_orders",
    )
    assert_rows_equal(
        any_size.run(stress.stress_scores), expected, "book_id", "scenario_id"
    )


def test_minimax_matches_brute_force_on_dense_random_books(spark, tmp_path):
    rng = random.Random(5)
    side_signs = {"BID": -1, "ASK": 1}

    def make_capture(book_id):
        resting = [
            {
                "order_id": order_id,
                "side": side,
                "price": 20 + side_signs[side] * rng.randint(-1, 12) / 4,
                "volume": rng.randint(1, 5),
            }
            for order_id, side in enumerate(
                rng.choices(list(side_signs), k=rng.randrange(40)), 1
            )
        ]
        counters = {
            "orders_added": 3,
            "orders_removed": 1,
            "market_order_volume": rng.randrange(21),
        }
        return {
            "book_id": book_id,
            "symbol": "x",
            "resting": resting,
            "suspect_order_id": rng.randrange(13),
            **counters,
        }

    def make_scenario(scenario_id):
        draws = zip(
            rng.choices(list(side_signs), k=scenario_id % 6),
            rng.choices((0.0, 0.3, 0.9, 0.99), k=5),
        )
        noise = [
            {"side": side, "u": u, "volume": rng.randint(1, 5)} for side, u in draws
        ]
        return {
            "scenario_id": scenario_id,
            "market_volume": rng.randint(1, 20),
            "noise": noise,
        }

    tables = {
        BOOK_STATES: list(map(make_capture, range(200))),
        SCENARIOS: list(map(make_scenario, range(18))),
    }
    data = DataFolder(spark, write_tables(tmp_path, tables))
    test_risk_under_each_scenario(data)
    test_risk_without_noise(data)


@pytest.mark.parametrize("longest", [0, UNROLLED_ORDERS + 5])
def test_scenarios_of_any_length_match_brute_force(spark, tmp_path, longest):
    rng = random.Random(longest)
    side_signs = {"BID": -1, "ASK": 1}

    def make_order(order_id, side):
        price = 20 + side_signs[side] * rng.randint(0, 14) / 10
        return {
            "order_id": order_id,
            "side": side,
            "price": price,
            "volume": rng.randint(1, 5),
        }

    def make_capture(book_id):
        resting = [
            make_order(*id_and_side)
            for id_and_side in enumerate(
                rng.choices(list(side_signs), k=rng.randrange(30)), 1
            )
        ]
        counters = {"orders_added": 3, "orders_removed": 1, "market_order_volume": 5}
        return {
            "book_id": book_id,
            "symbol": "x",
            "resting": resting,
            "suspect_order_id": rng.randrange(9),
            **counters,
        }

    def make_scenario(scenario_id):
        noise_sides = rng.choices(list(side_signs), k=scenario_id % (longest + 1))
        noise = [
            {"side": side, "u": rng.random(), "volume": rng.randint(1, 5)}
            for side in noise_sides
        ]
        return {
            "scenario_id": scenario_id,
            "market_volume": rng.randint(0, 40),
            "noise": noise,
        }

    tables = {
        BOOK_STATES: list(map(make_capture, range(100))),
        SCENARIOS: list(map(make_scenario, range(28))),
    }
    data = DataFolder(spark, write_tables(tmp_path, tables))
    test_risk_under_each_scenario(data)
    test_noise_placement(data)


def test_risk_summary(data):
    summaries = data.run(stress.stress_risk_summary)
    expected = []
    for row in summaries:
        scores = sorted_risk_scores(stressed_books(data)[row["book_id"]])
        assert any(
            Rounded(score).matches(row["p95_risk"])
            for score in scores_near_percentile(scores, 0.95, 1e-4)
        )
        aggregations = {
            "avg_risk": fmean,
            "max_risk": max,
            "min_risk": min,
            "stddev_risk": stdev,
        }
        expected.append(
            row
            | {"total_scenarios": len(scores)}
            | {k: Rounded(f(scores)) for k, f in aggregations.items()}
        )
    assert len(summaries) == len(stressed_books(data))
    assert_rows_equal(summaries, expected, "book_id")


def test_totals_scale_up_for_failed_scenarios(data):
    scenario_count = len(data.table("scenarios"))
    expected = [
        {
            "book_id": book_id,
            "scenario_count": scenario_count,
            "succeeded": len(rows),
            "total_risk": fmean(sorted_risk_scores(rows)) * scenario_count,
            "max_risk": max(sorted_risk_scores(rows)),
        }
        for book_id, rows in stressed_books(data).items()
    ]
    assert_rows_equal(data.run(stress.stress_risk_totals), expected, "book_id")


def test_top_scenarios(data):
    def round_score(score):
        quantized = Decimal(repr(score)).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        return float(quantized.quantize(Decimal("0.01"), ROUND_HALF_UP))

    expected = []
    for rows in stressed_books(data).values():
        rounded = [row | {"risk_score": round_score(row["risk_score"])} for row in rows]
        rounded.sort(key=lambda row: (-row["risk_score"], row["scenario_id"]))
        expected += [
            row | {"risk_rank": rank} for rank, row in enumerate(rounded[:5], 1)
        ]
    columns = (
        "book_id",
        "risk_rank",
        "scenario_id",
        "risk_score",
        "market_volume",
        "noise_orders",
    )
    assert_rows_equal(
        data.run(stress.stress_top_scenarios),
        select_columns(expected, *columns),
        "book_id",
        "risk_rank",
    )


def test_red_flags(data):
    books = select_columns(
        data.table("book_states"), "book_id", "symbol", "captured_at"
    )
    scored_books = [
        book | brute_force.risks(stressed_books(data)[book["book_id"]])
        for book in books
    ]
    assert_rows_equal(
        data.run(stress.stress_red_flags),
        filter(brute_force.is_red_flag, scored_books),
        "book_id",
    )


def test_percentiles_by_symbol(data):
    rows_by_symbol = group_by(all_stress_rows(data), "symbol")
    result = data.run(stress.symbol_risk_percentiles)
    assert sorted(row["symbol"] for row in result) == sorted(rows_by_symbol)
    for row in result:
        scores = sorted_risk_scores(rows_by_symbol[row["symbol"]])
        assert (row["books"], row["scores"]) == (
            len(group_by(rows_by_symbol[row["symbol"]], "book_id")),
            len(scores),
        )
        assert (row["avg_risk"], row["max_risk"]) == pytest.approx(
            (fmean(scores), scores[-1]), rel=1e-11
        )
        assert pytest.approx(row["p50_risk"], rel=1e-11) in scores_near_percentile(
            scores, 0.5, 1e-3
        )
        assert pytest.approx(row["p95_risk"], rel=1e-11) in scores_near_percentile(
            scores, 0.95, 1e-3
        )


def test_latest_books_under_default_scenarios(spark, data):
    scenarios = collect_rows(operators.draw_scenarios(spark))
    expected = []
    for symbol, captures in group_by(data.table("book_states"), "symbol").items():
        latest = max(
            captures, key=lambda capture: (capture["captured_at"], capture["book_id"])
        )
        scored_rows = select_columns(
            brute_force.run_stress_scenarios(*book_and_suspect(latest), scenarios),
            "noise_orders",
            "risk_score",
        )
        expected += [
            {"symbol": symbol, "book_id": latest["book_id"], **scenario, **row}
            for scenario, row in zip(scenarios, scored_rows)
        ]
    assert_rows_equal(
        data.run(stress.stress_seeded_scenarios), expected, "symbol", "scenario_id"
    )


def test_default_scenarios_are_uniform_and_depend_only_on_seed_and_id(spark):
    scenarios = collect_rows(operators.draw_scenarios(spark))
    noise = [order for scenario in scenarios for order in scenario["noise"]]
    assert [scenario["scenario_id"] for scenario in scenarios] == list(range(200))
    assert {len(scenario["noise"]) for scenario in scenarios} == {1, 2, 3, 4, 5}
    assert all(500 <= scenario["market_volume"] <= 2000 for scenario in scenarios)
    assert all(0 <= order["u"] < 1 and 10 <= order["volume"] <= 500 for order in noise)
    assert fmean(scenario["market_volume"] for scenario in scenarios) == pytest.approx(
        1250, abs=150
    )
    assert fmean(order["u"] for order in noise) == pytest.approx(0.5, abs=0.1)
    assert fmean(order["side"] == "BID" for order in noise) == pytest.approx(
        0.5, abs=0.1
    )
    assert collect_rows(operators.draw_scenarios(spark, 7)) == scenarios[:7]
    assert collect_rows(operators.draw_scenarios(spark, 7, seed=1)) != scenarios[:7]


def test_no_runnable_scenario(spark, made_up):
    books_df = captures_to_books(BOOK_STATES.load(spark, made_up.path))
    grid = operators.ScenarioGrid.of(
        spark.createDataFrame([(1, None, [])], SCENARIOS.schema)
    )
    assert operators.stress_scores(books_df, ["book_id"], grid).isEmpty()
    assert operators.compute_risk_totals(books_df, ["book_id"], grid).drop(
        "book_id"
    ).distinct().collect() == [(1, 0, 0.0, 0.0)]


@pytest.mark.parametrize(
    "prices, counters, score, summary, riskiest",
    [
        (
            (99.5, 110.0, 111.0),
            (5, 0),
            149.94021522518932,
            (149.26, 151.67, 147.46, 0.70, 150.12),
            [35, 183, 75, 16, 81],
        ),
        (
            (99.75, 100.25, 100.5),
            (100, 90),
            79.44021522518932,
            (54.31, 78.91, 31.49, 14.22, 77.11),
            [183, 75, 35, 81, 16],
        ),
    ],
    ids=["wide spread", "narrow spread"],
)
def test_book_with_bid_wall_matches_known_scores(
    spark, prices, counters, score, summary, riskiest
):
    def make_scenario(scenario_id):
        rng = random.Random(42 + scenario_id)
        market_volume = rng.randint(500, 2000)
        noise_count = rng.randint(1, 5)
        return (
            scenario_id,
            market_volume,
            [
                (rng.choice(["BID", "ASK"]), rng.random(), rng.randint(10, 500))
                for _ in range(noise_count)
            ],
        )

    resting = [
        (1, "BID", 100.0, 50, 0),
        (2, "BID", prices[0], 100, 0),
        (99999, "BID", 100.0, 50_000, 0),
    ]
    resting += [(3, "ASK", prices[1], 10, 0), (4, "ASK", prices[2], 20, 0)]
    books_df = captures_to_books(
        spark.createDataFrame(
            [(1, "x", None, resting, 99999, 1000, *counters)], BOOK_STATES.schema
        )
    )
    grid = operators.ScenarioGrid.of(
        spark.createDataFrame(map(make_scenario, range(200)), SCENARIOS.schema)
    )
    scores_df = operators.stress_scores(books_df, ["book_id"], grid)

    scored_book = with_features(with_risk_score(books_df)).first()
    assert (
        scored_book.heuristic_score,
        scored_book.bid_vol,
        scored_book.imbalance,
    ) == (score, 50_050, 0.9992011184341921)
    assert operators.summarize_risk(scores_df, ["book_id"]).first() == (
        1,
        200,
        *summary,
    )
    assert [
        row.scenario_id
        for row in operators.get_top_scenarios(scores_df, ["book_id"])
        .orderBy("risk_rank")
        .collect()
    ] == riskiest
