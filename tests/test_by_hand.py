"""Query tests against hand-computed results on synthetic rows, each with a boundary and a null."""

from datetime import date
from decimal import Decimal

import pytest

from gatebook import labels
from gatebook.queries.index import QUERIES
from tests.building import day, timestamp_at_hour, sale, make_valid_season, write_feeds
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on the given feeds, leaving the other feeds empty."""

    def run_query(name, **tables):
        return QUERIES[name](
            spark, write_feeds(tmp_path_factory.mktemp(name), tables)
        ).collect()

    return run_query


def fan(fan_id, **overrides):
    return {
        "fan_id": fan_id,
        "club_id": 1,
        "loaded_at": timestamp_at_hour(0),
        **overrides,
    }


def game(number, **overrides):
    return {
        "game_id": f"G{number}",
        "game_date": day(number),
        "club_id": 1,
        **overrides,
    }


def scan(transaction_id, tickets, **overrides):
    ids = {"transaction_id": transaction_id, "fan_id": "F1", "game_id": "G1"}
    return {**ids, "tickets_scanned": tickets, **overrides}


def purchases(games_by_fan, **overrides):
    """Build one sale for each game number listed for each fan."""
    return [
        sale(f"{fan_id}-{index}", fan_id=fan_id, game_id=f"G{number}", **overrides)
        for fan_id, numbers in games_by_fan.items()
        for index, number in enumerate(numbers)
    ]


def make_game_feeds(*game_specs):
    """Build feeds from per-game (tier, weekday, capacity, tickets sold, tickets scanned) tuples."""
    feeds = {"games": [], "ticket_sales": [], "attendance": []}
    for number, (tier, weekday, capacity, sold, scanned) in enumerate(
        game_specs, start=1
    ):
        feeds["games"].append(
            game(number, opponent_tier=tier, weekday=weekday, capacity=capacity)
        )
        if sold:
            feeds["ticket_sales"].append(
                sale(f"T{number}", game_id=f"G{number}", quantity=sold)
            )
            feeds["attendance"].append(
                scan(f"T{number}", scanned, game_id=f"G{number}")
            )
    return feeds


def test_duplicate_keys(run):
    actual = run(
        "duplicate_keys",
        fans=[
            fan("F1"),
            fan("F1", loaded_at=timestamp_at_hour(1)),
            fan("F1", city="", loaded_at=timestamp_at_hour(2)),
        ],
        ticket_sales=[sale("T1"), sale("T1"), sale("T2")],
        attendance=[
            scan("T1", 1, attendance_id="A1"),
            scan("T1", 1, attendance_id="A2"),
            *[scan(None, 1)] * 2,
        ],
    )
    assert_same_rows(
        actual,
        [
            ("fans", "F1", 3, 2),
            ("ticket_sales", "T1", 2, 1),
            ("attendance", "T1", 2, 1),
        ],
    )


def test_broken_references(run):
    buyers = ["F1", None, "f1", "f1", "F1 "]
    sales = [sale(f"T{number}", fan_id=buyer) for number, buyer in enumerate(buyers)]
    actual = run("broken_references", fans=[fan("F1")] * 2, ticket_sales=sales)
    assert len(actual) == 9
    assert_same_rows(
        [row for row in actual if row[2:] != (0, 0, 0, 0)],
        [
            ("ticket_sales", "fan_id", 5, 1, 3, 2),
            ("ticket_sales", "game_id", 5, 0, 5, 1),
            ("ticket_sales", "campaign_id", 5, 5, 0, 0),
        ],
    )


def test_constraint_violations(run):
    season = make_valid_season()
    season["ticket_sales"] += [
        sale("free", ticket_revenue=0, purchase_channel=""),
        sale("a cent", ticket_revenue=Decimal("0.01")),
        sale("filled", ticket_revenue=None),
        sale("unfillable", ticket_revenue=None, seat_section=None),
        sale("rejected", quantity=0, fan_id=None),
    ]
    actual = run("constraint_violations", **season)
    assert len(actual) == 56
    assert_same_rows(
        [row for row in actual if row.violations],
        [
            ("ticket_sales", "seat_section", "not_null", 7, 1),
            ("ticket_sales", "ticket_revenue", "not_null", 7, 1),
            ("ticket_sales", "ticket_revenue", "positive", 7, 1),
        ],
    )


def test_game_bound_violations(run):
    feeds = make_game_feeds(
        (None, None, 5, 5, 5), (None, None, 5, 6, 8), (None, None, None, 1, None)
    )
    feeds["attendance"] += [scan("T1", None, game_id="G9"), scan("unsold", 99)]
    assert_same_rows(
        run("game_bound_violations", **feeds),
        [
            ("G2", "sold_over_capacity", 6, 5, 1),
            ("G3", "sold_over_capacity", 1, None, None),
            ("G2", "scanned_over_sold", 8, 6, 2),
            ("G9", "scanned_over_sold", 0, None, None),
        ],
    )


def test_game_calendar(run):
    sunday = date(2023, 12, 31)
    monday = date(2024, 1, 1)
    mislabelled = game(2, game_date=monday, weekday="Friday", opponent="Owls")
    games = [game(1, game_date=sunday), mislabelled]
    assert sorted(run("game_calendar", games=games)) == [
        ("G1", sunday, "Weekday", "Sunday", 7, "Dec 31", "Dec 2023", 202312),
        ("G2", monday, "Weekend", "Monday", 1, "Jan 01 Owls", "Jan 2024", 202401),
    ]


def test_age_bands(run):
    bands = {
        None: None,
        0: None,
        1: "18-24",
        24: "18-24",
        25: "25-34",
        200: "65+",
        201: None,
    }
    fans = [fan(f"F{age}", age=age) for age in bands] + [
        fan("told", age=64, age_group="65+")
    ]
    expected = [(f"F{age}", age, band, band) for age, band in bands.items()]
    assert_same_rows(
        run("age_bands", fans=fans), [*expected, ("told", 64, "55-64", "65+")]
    )


def test_first_seen_date(run):
    fans = [
        fan("F1", join_date=day(5)),
        fan("F2", join_date=day(5)),
        fan("F3"),
        fan("F4"),
    ]
    sales = [
        sale("T1", purchase_date=day(4)),
        sale("refund", purchase_date=day(1), quantity=-1),
        sale("T2", fan_id="F2", purchase_date=None),
        sale("T3", fan_id="F3", purchase_date=day(9)),
        sale("T4", fan_id="stranger"),
    ]
    assert sorted(run("first_seen_date", fans=fans, ticket_sales=sales)) == [
        ("F1", day(4), day(4)),
        ("F2", None, day(5)),
        ("F3", day(9), day(9)),
        ("F4", None, None),
    ]


def test_second_game_conversion(run):
    second_purchase_dates = {
        "ahead": day(1),
        "next day": day(2),
        "just": day(15),
        "late": day(16),
        "never": None,
    }
    sales = purchases(dict.fromkeys(second_purchase_dates, [1, 1]))
    sales += [
        sale(fan_id, fan_id=fan_id, game_id="G40", purchase_date=dt)
        for fan_id, dt in second_purchase_dates.items()
    ]
    sales += [
        sale("plan", ticket_type=labels.SEASON_TICKET),
        sale("single", game_id="G40"),
    ]
    actual = run(
        "second_game_conversion", games=[game(1), game(40)], ticket_sales=sales
    )
    assert sorted(actual) == [(202310, 5, 1, 2, 1, 1), (202311, 1, 0, 0, 0, 1)]


def test_repeat_and_retention(run):
    games_by_fan = {
        "twice one game": [1, 1],
        "both halves": [1, 2],
        "late": [2],
        "member": [1, 2],
    }
    statuses = {**dict.fromkeys([*games_by_fan, "idle"]), "member": labels.MEMBER}
    fans = [
        fan(fan_id, membership_status=status) for fan_id, status in statuses.items()
    ]
    feeds = {
        "fans": fans,
        "games": [game(1), game(2)],
        "ticket_sales": purchases(games_by_fan),
    }
    assert run("repeat_and_retention", **feeds) == [(3, 1, 33.3, 2, 1, 50.0)]


GAMES = make_game_feeds(
    ("Marquee", "Friday", 10, 8, 6),
    ("Marquee", "Sunday", 300, 100, 110),
    ("Marquee", "Thursday", None, 3, 1),
    (None, None, 10, 4, 4),
    ("Value", "Monday", 20, None, None),
)


def test_tier_day_pivot(run):
    assert_same_rows(
        run("tier_day_pivot", **GAMES),
        [
            ("Marquee", None, (80.0 + 33.3) / 2, 66.7, (25.0 - 10.0) / 2),
            ("Standard", None, None, None, None),
            ("Value", None, None, None, None),
        ],
    )


def test_no_show_by_day_type(run):
    expected = [("Weekend", 2, 7.5), ("Weekday", 2, 33.35)]
    assert_same_rows(run("no_show_by_day_type", **GAMES), expected)


def test_game_board(run):
    actual = {row.game_id: row[4:] for row in run("game_board", **GAMES)}
    assert len(actual) == 5
    assert actual["G1"] == (10, 40, 8, 6, None, 5.0, 0.8, 2, 2, 0.25)
    assert actual["G3"][6:9] == (None, -3, 2)
    assert actual["G5"] == (20, None, None, None, None, None, None, 20, None, 1.0)


def test_ticketing_cards(run):
    orphan_sale = sale("unknown game", game_id="G9")
    feeds = {**GAMES, "ticket_sales": [*GAMES["ticket_sales"], orphan_sale]}
    actual = {row[:4]: row[4:] for row in run("ticketing_cards", **feeds)}
    assert len(actual) == 2 * (4 + 3 + 2 + 1)
    assert actual[7, None, None, None][:5] == (5, 340, 160, 115, 121)
    assert actual[3, None, None, None] == (
        1,
        10,
        40,
        4,
        4,
        10.0,
        40.0,
        0.4,
        1.0,
        6,
        0,
        0.0,
    )
    assert actual[0, "Value", "Weekday", "Oct 2023"] == (
        1,
        20,
        *[None] * 7,
        20,
        None,
        1.0,
    )


def test_sell_through_matrix(run):
    assert_same_rows(
        run("sell_through_matrix", **GAMES),
        [
            ("Marquee", None, None, None, None, 0.8, None, 1 / 3, 111 / 310),
            (None, *[None] * 7, 0.4),
            ("Value", *[None] * 8),
        ],
    )


def test_upsell_opportunity(run):
    sales = purchases({"five": range(5), "four": range(4), "member": range(5)})
    sales += purchases({"large": range(5)}, quantity=3)
    fans = [
        fan("five"),
        fan("four"),
        fan("large"),
        fan("member", membership_status=labels.MEMBER),
    ]
    actual = run("upsell_opportunity", fans=fans, ticket_sales=sales)
    assert_same_rows(actual, [(2, 2.0, 20.0, 24.0)])


def test_low_usage_members(run):
    usage = {
        "exact": (4, 3),
        "rounds up": (40_000, 29_999),
        "under": (3, 2),
        "unused": (1, None),
    }
    actual = run(
        "low_usage_members",
        fans=[
            fan(fan_id, membership_status=labels.MEMBER) for fan_id in [*usage, "idle"]
        ],
        ticket_sales=[
            sale(fan_id, fan_id=fan_id, quantity=sold)
            for fan_id, (sold, _) in usage.items()
        ],
        attendance=[
            scan(fan_id, used, fan_id=fan_id) for fan_id, (_, used) in usage.items()
        ],
    )
    assert sorted(actual) == [
        ("under", 3, 2, 0.6667, 40, 2, 80),
        ("unused", 1, 0, 0, 40, 2, 80),
    ]


def test_owned_vs_paid_roi(run):
    financials = [
        ("Email", 10, "20.50"),
        ("Push", None, "9.49"),
        (None, 0, "5"),
        ("email", 0, None),
    ]
    campaigns = [
        {
            "channel": channel,
            "cost": cost,
            "revenue_generated": revenue and Decimal(revenue),
        }
        for channel, cost, revenue in financials
    ]
    actual = run("owned_vs_paid_roi", campaigns=campaigns)
    assert sorted(actual) == [("owned", 2, 10, 30, 2.0), ("paid", 2, 0, 5, None)]


def test_campaign_lift(run):
    purchase_days = {
        "on the last day": 20,
        "too late": 21,
        "on the first day": 10,
        "earlier": 9,
    }
    window = {"club_id": 1, "target_segment": "Prospects", "start_date": day(10)}
    recipients = ["on the last day", "on the last day", "too late", "earlier"]
    actual = run(
        "campaign_lift",
        fans=[
            fan(fan_id, membership_status=labels.NON_MEMBER)
            for fan_id in [*purchase_days, "a", "b", "c"]
        ],
        ticket_sales=[
            sale(fan_id, fan_id=fan_id, purchase_date=day(offset))
            for fan_id, offset in purchase_days.items()
        ],
        campaign_windows=[
            {**window, "campaign_id": "C1", "end_date": day(20)},
            {**window, "campaign_id": "open"},
        ],
        campaign_responses=[
            {"campaign_id": "C1", "fan_id": fan_id} for fan_id in recipients
        ],
    )
    assert sorted(actual) == [("C1", 2, 1, 4, 1, 0.25), ("open", 0, 0, 6, 3, None)]


CAMPAIGNS = {
    "campaigns": [
        dict(
            campaign_id="C1", cost=8, impressions=2, conversions=4, revenue_generated=90
        ),
        dict(campaign_id="C2", cost=5, clicks=1, conversions=0),
    ],
    "campaign_responses": [
        {"campaign_id": "C1", "fan_id": "F1", "clicked": 1, "converted": 1},
        {"campaign_id": "C1", "fan_id": "F1"},
        {"campaign_id": None, "clicked": 1},
    ],
    "ticket_sales": [
        sale("T1", campaign_id="C1"),
        sale("T2", campaign_id="C1"),
        sale("filled", campaign_id="C1", quantity=2, ticket_revenue=None),
    ],
}


def test_campaign_rollup(run):
    assert sorted(run("campaign_rollup", **CAMPAIGNS)) == [
        ("C1", 2, 1, 1, 160, 0, None, -3, 70),
        ("C2", 0, 0, 0, 0, None, -1, 0, None),
    ]


def test_campaign_board(run):
    assert [row[5:] for row in sorted(run("campaign_board", **CAMPAIGNS))] == [
        (2, 0.5, 0.5, 8, 90, 2.0, 10.25),
        (None, None, None, 5, None, None, -1.0),
    ]


SPONSORSHIP = [
    {
        "sponsor_name": "Acorn",
        "sponsor_id": sponsor,
        "activation_name": name,
        "engagements": count,
    }
    for sponsor, name, count in [
        ("S1", "Halftime Contest", 2),
        ("S1", "Halftime Contest", 2),
        ("S2", "Mobile App Banner", None),
        ("S2", "Blimp", 0),
        (None, None, 1),
    ]
]


def test_sponsorship_cards(run):
    groups = [(0, "Acorn", None), (1, "Acorn", None), (2, None, None), (3, None, None)]
    expected = [(*group, 2, None, 5, None, None) for group in groups]
    assert_same_rows(run("sponsorship_cards", sponsorship=SPONSORSHIP), expected)


def test_sponsor_activation_matrix(run):
    actual = run("sponsor_activation_matrix", sponsorship=SPONSORSHIP)
    assert actual == [("Acorn", None, 4, None, None, None, None, 1, 5)]


def test_game_bundles(run):
    sales = purchases(
        {"a": [1, 1, 2, 3, 4, 5], "b": [1, 3], "c": [3, 4], "d": [3], None: [1, 2]}
    )
    sales += purchases({"group": [1, 2]}, ticket_type=labels.GROUP)
    actual = run(
        "game_bundles",
        games=[
            game(1, capacity=100),
            game(2, capacity=3),
            game(3),
            game(4),
            game(5, club_id=2),
        ],
        ticket_sales=sales,
        attendance=[
            scan(row["transaction_id"], 1, game_id=row["game_id"]) for row in sales
        ],
    )
    assert sorted(actual) == [
        ("G1", "G2", 1, 2, 1, 1, 4, 2.0),
        ("G1", "G3", 2, 2, 4, 2, 4, 1.0),
        ("G1", "G4", 3, 2, 2, 1, 4, 1.0),
    ]


def test_slice_dashboard(run):
    # Only G1 is a weekend Value game, only F1 is under 35, and the Marquee game has no sponsor.
    assert {
        row.dataset: row[1:] for row in run("slice_dashboard", **make_valid_season())
    } == {
        "ticketing_cards": (2, 8, 40),
        "game_board": (2, 1, 40),
        "sell_through_matrix": (2, 1, 0.1),
        "revenue_by_ticket_type": (2, 1, 40),
        "fan_cards": (3, 4, 1),
        "segment_profile": (3, 1, 1),
        "rfm_grid": (3, 1, 1),
        "retention_targets": (3, 0, 0),
        "marketing_cards": (4, 4, 1),
        "campaign_board": (4, 1, 1),
        "segment_conversion": (4, 4, 1),
        "sponsorship_cards": (5, 0, 0),
        "sponsor_activation_board": (5, 0, 0),
        "sponsor_activation_matrix": (5, 0, 0),
    }
