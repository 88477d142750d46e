"""Builders for small test feeds. All fans, clubs, sponsors and data defects are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatebook import labels
from gatebook.sources import schemas

Rows = list[dict]


def day(number: int) -> date:
    """Return the date ``number`` days after the start of the test season."""
    return date(2023, 10, 1) + timedelta(days=number)


def timestamp_at_hour(number: float) -> datetime:
    """Return the UTC timestamp ``number`` hours after the start of the test season."""
    return datetime(2023, 10, 1, tzinfo=UTC) + timedelta(hours=number)


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples."""
    schema = StructType.fromDDL(ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def make_feed_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a raw feed DataFrame from dictionaries; omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schemas.RAW_SCHEMAS[name]), schemas.RAW_SCHEMAS[name]
    )


def feeds(spark: SparkSession, **tables: Rows) -> dict[str, DataFrame]:
    """Create a DataFrame for every raw feed; omitted feeds are empty."""
    return {
        name: make_feed_df(spark, name, tables.get(name, []))
        for name in schemas.RAW_SCHEMAS
    }


def write_feed_file(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write rows of a feed as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schemas.RAW_SCHEMAS[name]), path)


def write_feeds(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write every raw feed to a directory; omitted feeds are empty."""
    for name in schemas.RAW_SCHEMAS:
        write_feed_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _rows_to_dicts(name: str, rows: Iterable[tuple]) -> Rows:
    return [
        dict(zip(schemas.RAW_SCHEMAS[name].names, row, strict=True)) for row in rows
    ]


def sale(transaction_id: str, **values) -> dict:
    """Build a sale record, with keyword arguments overriding the defaults."""
    defaults = {
        "fan_id": "F1",
        "game_id": "G1",
        "ticket_type": labels.SINGLE_GAME,
        "seat_section": "Upper Level",
        "quantity": 1,
        "ticket_revenue": Decimal(40),
        "purchase_date": day(0),
        "purchase_channel": "Website",
        "loaded_at": timestamp_at_hour(0),
    }
    return {"transaction_id": transaction_id, **defaults, **values}


def make_valid_season() -> dict[str, Rows]:
    """Build a minimal season that passes every data quality check."""
    opponent = ' Söder, "the Herons"'
    feed_rows = {
        "fans": [
            (
                "F1",
                "25-34",
                "Alder",
                "Walk-Up",
                labels.NON_MEMBER,
                day(0),
                None,
                1,
                timestamp_at_hour(0),
            ),
            (
                "F2",
                "65+",
                "Birch",
                "Walk-Up",
                labels.MEMBER,
                day(0),
                None,
                1,
                timestamp_at_hour(0),
            ),
        ],
        "games": [
            (
                "G1",
                opponent,
                day(5),
                "Friday",
                "Regular Season",
                "Home",
                "Value",
                10,
                1,
            ),
            (
                "G2",
                "Owls",
                day(9),
                "Tuesday",
                "Regular Season",
                "Home",
                "Marquee",
                10,
                1,
            ),
        ],
        "attendance": [
            ("A1", "T1", "F1", "G1", 1, 1, timestamp_at_hour(1)),
            ("A2", "T2", "F1", "G2", 2, 1, timestamp_at_hour(1)),
            ("A3", "T3", "F2", "G2", 0, 0, timestamp_at_hour(1)),
        ],
        "campaigns": [
            (
                "C1",
                "Autumn",
                "Promotion",
                "Email",
                "Prospects",
                day(0),
                10,
                1,
                1,
                1,
                40,
            ),
        ],
        "campaign_responses": [("R1", "C1", "F1", 1, 1, 1, timestamp_at_hour(0))],
        "sponsorship": [
            ("P1", "S1", "Acorn Bank", "Halftime Contest", "G1", 100, 5, 7)
        ],
    }
    sales = [
        sale("T3", fan_id="F2", game_id="G2", ticket_type=labels.SEASON_TICKET),
        sale("T1", campaign_id="C1"),
        sale("T2", game_id="G2", quantity=2),
    ]
    return {
        "ticket_sales": sales,
        **{name: _rows_to_dicts(name, rows) for name, rows in feed_rows.items()},
    }


class _RandomValueGenerator(random.Random):
    """Generates low-cardinality values so that ties, duplicates and exact halves are common."""

    def maybe(self, *values):
        """Return a random choice from the values, or occasionally None."""
        return None if self.random() < 0.07 else self.choice(values)

    def key(self, prefix: str, count: int):
        """Return a skewed foreign key: ID 0 a third of the time, and sometimes null or orphaned."""
        number = 0 if self.random() < 1 / 3 else self.randrange(count + 2)
        return self.maybe(f"{prefix}{number:03d}")

    def money(self, *amounts: str):
        """Return one of the amounts as a Decimal, or occasionally None."""
        return self.maybe(*map(Decimal, amounts))

    def deliveries(self, prefix: str, count: int, values) -> list[tuple]:
        """Generate rows with exact duplicates and conflicting versions, skewed to the first ID."""
        rows = []
        for number in range(count):
            num_versions = count // 3 if number == 0 else self.choice([1, 1, 1, 2])
            for load_hour in self.sample(range(5000), num_versions):
                row = (f"{prefix}{number:03d}", *values(), timestamp_at_hour(load_hour))
                rows += [row] * self.choice([1, 1, 1, 2])
        self.shuffle(rows)
        return rows


def make_edge_case_season(seed: int = 0) -> dict[str, Rows]:
    """Build a small season with nulls wherever allowed, orphaned records, ties and hot keys."""
    rng = _RandomValueGenerator(seed)
    maybe, key, money = rng.maybe, rng.key, rng.money
    num_fans = 160
    num_games = 13
    num_sales = 700
    num_campaigns = 14
    sections = (
        "Upper Level",
        "Upper Level",
        "Club Level",
        "Courtside & Premium",
        "Roof",
    )
    target_segments = (
        "Prospects",
        "Past Buyers",
        "Past Buyers",
        "Lapsed Buyers",
        "Frequent Buyers",
        "All",
    )

    def make_fan():
        return (
            maybe("18-24", "25-34", "35-44", "65+", None),
            maybe(
                "PORT OF ALDER",
                "\toffwick\xa0",
                "d'émery-le-haut",
                " ",
                "ЛЕСОВО",
                "霧町",
                "Elm",
            ),
            maybe("Walk-Up", "Newsletter"),
            maybe(*[labels.NON_MEMBER] * 6, labels.MEMBER, "Waiting List"),
            maybe(day(-30), day(90)),
            maybe(-1, 0, 1, 24, 25, 64, 65, 200, 201),
            maybe(1, 1, 2, 3),
        )

    def make_ticket_sale():
        return (
            key("F", num_fans),
            key("G", num_games),
            maybe(
                *[labels.SINGLE_GAME] * 5, labels.SEASON_TICKET, labels.GROUP, "Gift"
            ),
            maybe(*sections),
            maybe(-1, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 6, 8),
            money(
                "-10.01",
                "0.00",
                "0.03",
                "10.01",
                "10.02",
                "20.50",
                "44.00",
                "88.00",
                "395.25",
            ),
            maybe(*map(day, range(0, 180, 9))),
            maybe("WEB", " mobile\xa0 app\t", "box  office", "", "NA", "Website"),
            maybe(None, None, "C000", "C001", "C999"),
        )

    def make_game(number):
        return (
            f"G{number:03d}",
            maybe("Owls", 'The "Reds", Söder', ""),
            day(rng.randrange(0, 180, 11)),
            maybe(*labels.WEEKDAYS, "friday"),
            maybe(labels.REGULAR_SEASON, "Retro Night"),
            maybe("Home"),
            maybe(*labels.TIERS, "Exhibition"),
            maybe(0, 80, 160, 160, 200, 400, 2000),
            rng.randint(1, 2),
        )

    def make_attendance_record(number):
        foreign_keys = (key("T", num_sales), key("F", num_fans), key("G", num_games))
        return (
            f"A{number:04d}",
            *foreign_keys,
            maybe(0, 0, 1, 2, 5),
            maybe(0, 1),
            timestamp_at_hour(number * 5),
        )

    def make_campaign(number):
        return (
            f"C{number:03d}",
            maybe("Autumn", "Two, for one", "Édition"),
            maybe("Promotion", "Upsell", "Win-Back"),
            maybe("Email", "SMS", "Paid Social"),
            maybe(*target_segments),
            maybe(day(10), day(60), day(120)),
            money("0.00", "0.10", "100.00", "200.00"),
            maybe(0, 80, 400),
            maybe(0, 1, 5),
            maybe(0, 1, 8),
            money("0.30", "100.50", "300.00", "201.00"),
        )

    def make_campaign_window(number):
        start_day = rng.randrange(0, 130, 9)
        end_date = maybe(
            day(start_day - 9),
            day(start_day),
            day(start_day + 45),
            day(start_day + 90),
            None,
        )
        settings = (
            rng.choice([1, 1, 2]),
            rng.randint(1, 3),
            rng.choice(target_segments),
        )
        return (
            f"C{number:03d}",
            *settings,
            day(start_day),
            end_date,
            rng.choice([-1, 0, 5, 20, 1000]),
        )

    def make_response(number):
        flags = (maybe(0, 1), maybe(0, 1), maybe(0, 0, 1))
        sent_at = timestamp_at_hour(rng.randrange(0, 4000, 71))
        return (
            f"R{number:03d}",
            key("C", num_campaigns),
            key("F", num_fans),
            *flags,
            sent_at,
        )

    def make_sponsorship(number):
        return (
            f"P{number:03d}",
            key("S", 3),
            maybe("Acorn Bank", "ACORN BANK", "Élan", "Zinc"),
            maybe(
                "Halftime Contest", "Mobile App Banner", "Fan Zone Sampling", "Blimp"
            ),
            key("G", num_games),
            maybe(0, 1, 5, 25, 1000),
            maybe(0, 0, 1, 8, 300),
            money("0.50", "12.25", "100.00"),
        )

    def make_seat_request(number):
        inventory_key = (key("G", 2), maybe(*sections))
        return (
            number,
            *inventory_key,
            key("F", num_fans),
            maybe(-1, 0, 1, 2, 2, 4),
            timestamp_at_hour(rng.randrange(3)),
        )

    def make_box_office_line(number):
        fields = [
            rng.choice([f"X{number % 50}"] * 8 + ["", '""']),
            key("F", num_fans),
            key("G", num_games),
            "Single Game",
            rng.choice(
                ["Roof"] * 6 + ['"Roof, ""east"""', 'Row 5"', '"Roof', '"Roof"x', "a,b"]
            ),
            maybe("1", "2", "2", '"3"', "-1", "2.5", "+2"),
            maybe("40", "40.5", "-0.25", "12.00", "1e3", "4.125"),
            maybe("2024-02-29", "2023-10-01", "2023-10-10", "2023-02-29", "2024-1-5"),
            maybe("NA", " Box Office "),
            None,
        ]
        line = ",".join(field or "" for field in fields)
        return number, "till.csv", maybe(*[line] * 12, "", "transaction_id,fan_id")

    feed_rows = {
        "fans": rng.deliveries("F", num_fans, make_fan),
        "ticket_sales": rng.deliveries("T", num_sales, make_ticket_sale),
        "games": map(make_game, range(num_games)),
        "attendance": map(make_attendance_record, range(900)),
        "campaigns": map(make_campaign, range(num_campaigns)),
        "campaign_windows": map(make_campaign_window, range(num_campaigns - 1)),
        "campaign_responses": map(make_response, range(500)),
        "sponsorship": map(make_sponsorship, range(90)),
        "seat_inventory": [
            (f"G{number:03d}", section, 40, maybe(0, 10, 45))
            for number in range(2)
            for section in ("Upper Level", "Club Level")
        ],
        "seat_requests": [
            row
            for row in map(make_seat_request, range(300))
            for _ in range(1 + row[0] % 2)
        ],
        "box_office_csv": map(make_box_office_line, range(200)),
    }
    return {name: _rows_to_dicts(name, rows) for name, rows in feed_rows.items()}
