"""Boundary tests for seat allocation, pricing, ledger IDs and box office CSV parsing."""

import csv
import io
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from gatebook import labels
from gatebook.operators import box_office, sponsorship, ticketing
from tests.building import day, make_feed_df, make_df, timestamp_at_hour, sale


def make_requests_df(spark, quantities):
    common_fields = {
        "game_id": "G1",
        "seat_section": "Roof",
        "requested_at": timestamp_at_hour(0),
    }
    rows = [
        {"request_id": n, "quantity": qty, **common_fields}
        for n, qty in enumerate(quantities)
    ]
    return make_feed_df(spark, "seat_requests", rows + rows[:1])


def make_inventory_df(spark, seats, held_seats):
    row = {
        "game_id": "G1",
        "seat_section": "Roof",
        "seats": seats,
        "held_seats": held_seats,
    }
    return make_feed_df(spark, "seat_inventory", [row])


def test_allocation_stops_at_first_request_exceeding_capacity(spark):
    allocations_df = ticketing.allocate_capacity(
        make_requests_df(spark, [2, -9, 4, 1]), make_inventory_df(spark, 8, 3)
    )
    assert [row[-2:] for row in sorted(allocations_df.collect())] == [
        (2, "accepted"),
        (None, "invalid"),
        (6, "sold_out"),
        (7, "sold_out"),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_simultaneous_requests_are_allocated_in_id_order_across_tasks(spark):
    allocations_df = ticketing.allocate_capacity(
        make_requests_df(spark, [2] * 3000), make_inventory_df(spark, 4000, None)
    )
    assert [row[-2:] for row in sorted(allocations_df.collect())] == [
        (2 * n, "accepted" if n <= 2000 else "sold_out") for n in range(1, 3001)
    ]


def test_list_prices(spark):
    games = [{"game_id": "G1", "opponent_tier": "Marquee", "weekday": "Friday"}]
    sales = [
        sale("T1", quantity=2),
        sale("T2", ticket_type=labels.GROUP, quantity=10),
        sale("T3", ticket_type=labels.SEASON_TICKET, game_id=None),
        sale("T4", game_id="unknown"),
    ]
    priced_df = ticketing.price_tickets(
        make_feed_df(spark, "ticket_sales", sales), make_feed_df(spark, "games", games)
    )
    assert [row[1:3] for row in sorted(priced_df.collect())] == [
        (68.904, Decimal("137.81")),
        (58.5684, Decimal("585.68")),
        (35.2, Decimal("35.20")),
        (None, None),
    ]


@pytest.mark.parametrize(("base_fill", "wanted"), [(0.01, 0.3), (5.0, 1.0)])
def test_expected_fill_is_clamped_but_stays_null_for_unknown_tier(
    spark, base_fill, wanted
):
    games = [
        {"game_date": day(0), "opponent_tier": tier} for tier in ("Value", "Other")
    ]
    factors = replace(ticketing.DEMAND_FACTORS, base_fill=base_fill)
    rows = ticketing.demand_index(
        make_feed_df(spark, "games", games), factors
    ).collect()
    assert [row.expected_fill for row in rows] == [wanted, None]


def test_sponsorship_value_rounds_half_cents_to_even(spark):
    banner = {"activation_name": "Mobile App Banner", "engagements": 0}
    df = make_feed_df(
        spark, "sponsorship", [{**banner, "impressions": count} for count in (5, 15)]
    )
    values = [row.card_value for row in sponsorship.value_sponsorship(df).collect()]
    assert values == [Decimal("0.04"), Decimal("0.10")]


def test_ledger_ids_stay_unique_beyond_padding_width(spark):
    dfs = [spark.range(99), make_df(spark, "id bigint", [(None,), (-1,)])]
    by_ledger_id = dict(
        ticketing.merge_and_number(dfs, ["id"], "ledger_id", "T", 2).collect()
    )
    assert (len(by_ledger_id), by_ledger_id["T01"], by_ledger_id["T101"]) == (
        101,
        -1,
        None,
    )


def parse_csv_lines(spark, lines):
    rows = [{"line_id": n, "line_text": line} for n, line in enumerate(lines)]
    return sorted(
        box_office.parse_lines(make_feed_df(spark, "box_office_csv", rows)).collect()
    )


def make_csv_line(
    quantity="2", revenue="9.5", bought="2024-02-29", channel="NA", transaction="T1"
):
    return f"{transaction},F1,G1,Group,Roof,{quantity},{revenue},{bought},{channel},"


def test_parse_lines_assigns_first_matching_status(spark):
    # Synthetic box office CSV lines, deliberately malformed.
    cases = {
        make_csv_line(): "ok",
        make_csv_line(quantity="", revenue='""', bought=""): "ok",
        make_csv_line(
            quantity="9" * 18, revenue="-" + "9" * 16 + ".99", channel='15" screen'
        ): "ok",
        make_csv_line(channel='"' + 'long, ""quoted"" ' * 20_000 + '"'): "ok",
        make_csv_line() + ",spare": "bad_fields",
        make_csv_line()[:-1]: "bad_fields",
        make_csv_line(channel='"unclosed'): "bad_fields",
        make_csv_line(channel='"closed" early'): "bad_fields",
        " ": "bad_fields",
        make_csv_line(transaction='""', quantity="two"): "no_id",
        make_csv_line(quantity="9" * 19, revenue="NaN"): "bad_quantity",
        make_csv_line(quantity="2\n"): "bad_quantity",
        make_csv_line(quantity="٢"): "bad_quantity",
        make_csv_line(revenue="1.", bought="soon"): "bad_revenue",
        make_csv_line(revenue=" 1"): "bad_revenue",
        make_csv_line(bought="2023-02-29"): "bad_date",
        make_csv_line(bought="0000-01-01"): "bad_date",
        make_csv_line(bought="2024-02-29 10:00"): "bad_date",
    }
    parsed = parse_csv_lines(spark, [*cases, None, "", "transaction_id,fan_id"])
    assert [row.status for row in parsed] == list(cases.values())
    assert parsed[0][-5:] == (2, Decimal("9.50"), date(2024, 2, 29), "NA", None)
    assert all(row[-10:] == (None,) * 10 for row in parsed if row.status != "ok")


def test_parse_lines_round_trips_csv_writer_output(spark):
    rng = random.Random(3)

    def make_field():
        return "".join(rng.choices('a ,"\\é\n', k=rng.randrange(5)))

    records = [
        ["T", *[make_field() for _ in range(4)], "", "", "", make_field(), make_field()]
        for _ in range(400)
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    expected = [tuple(value or None for value in record) for record in records]
    assert [row[-10:] for row in parse_csv_lines(spark, lines)] == expected
