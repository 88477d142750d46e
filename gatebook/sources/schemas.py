"""Explicit schemas, primary keys and foreign keys for every table. No schema is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Schemas of the raw feeds, before cleaning.
RAW_SCHEMAS = {
    "fans": columns(
        fan_id=TEXT,
        age_group=TEXT,
        city=TEXT,
        acquisition_channel=TEXT,
        membership_status=TEXT,
        join_date=DATE,
        age=INT,
        club_id=BIGINT,
        loaded_at=TIMESTAMP,
    ),
    "games": columns(
        game_id=TEXT,
        opponent=TEXT,
        game_date=DATE,
        weekday=TEXT,
        game_type=TEXT,
        home_away=TEXT,
        opponent_tier=TEXT,
        capacity=BIGINT,
        club_id=BIGINT,
    ),
    "campaigns": columns(
        campaign_id=TEXT,
        campaign_name=TEXT,
        campaign_type=TEXT,
        channel=TEXT,
        target_segment=TEXT,
        send_date=DATE,
        cost=MONEY,
        impressions=BIGINT,
        clicks=BIGINT,
        conversions=BIGINT,
        revenue_generated=MONEY,
    ),
    "ticket_sales": columns(
        transaction_id=TEXT,
        fan_id=TEXT,
        game_id=TEXT,
        ticket_type=TEXT,
        seat_section=TEXT,
        quantity=BIGINT,
        ticket_revenue=MONEY,
        purchase_date=DATE,
        purchase_channel=TEXT,
        campaign_id=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "attendance": columns(
        attendance_id=TEXT,
        transaction_id=TEXT,
        fan_id=TEXT,
        game_id=TEXT,
        tickets_scanned=BIGINT,
        scanned_flag=INT,
        loaded_at=TIMESTAMP,
    ),
    "campaign_responses": columns(
        response_id=TEXT,
        campaign_id=TEXT,
        fan_id=TEXT,
        opened=INT,
        clicked=INT,
        converted=INT,
        sent_at=TIMESTAMP,
    ),
    "sponsorship": columns(
        sponsorship_id=TEXT,
        sponsor_id=TEXT,
        sponsor_name=TEXT,
        activation_name=TEXT,
        game_id=TEXT,
        impressions=BIGINT,
        engagements=BIGINT,
        estimated_value=MONEY,
    ),
    "campaign_windows": columns(
        campaign_id=TEXT,
        club_id=BIGINT,
        priority=INT,
        target_segment=TEXT,
        start_date=DATE,
        end_date=DATE,
        audience_size=BIGINT,
    ),
    "seat_inventory": columns(
        game_id=TEXT, seat_section=TEXT, seats=BIGINT, held_seats=BIGINT
    ),
    "seat_requests": columns(
        request_id=BIGINT,
        game_id=TEXT,
        seat_section=TEXT,
        fan_id=TEXT,
        quantity=BIGINT,
        requested_at=TIMESTAMP,
    ),
    "box_office_csv": columns(line_id=BIGINT, file_name=TEXT, line_text=TEXT),
}

# Primary key of each feed in a season.
PRIMARY_KEYS = {
    "fans": "fan_id",
    "games": "game_id",
    "campaigns": "campaign_id",
    "ticket_sales": "transaction_id",
    "attendance": "attendance_id",
    "campaign_responses": "response_id",
    "sponsorship": "sponsorship_id",
}
SEASON_FEEDS = tuple(PRIMARY_KEYS)

# Tables referenced by each fact table. Each foreign key is named after the parent's primary key.
PARENT_TABLES = {
    "ticket_sales": ("fans", "games", "campaigns"),
    "attendance": ("ticket_sales", "fans", "games"),
    "campaign_responses": ("campaigns", "fans"),
    "sponsorship": ("games",),
}

# The ingestion timestamp column, and the fallback ordering column for CSV feeds without one.
LOADED_AT = "loaded_at"
FILE_ORDER = "file_order"

# Feeds that can deliver a record more than once, so arrival order matters.
REDELIVERED_FEEDS = ("fans", "ticket_sales")

# Columns that a feed may omit entirely.
OPTIONAL_COLUMNS = frozenset({"age", "club_id", LOADED_AT, "sent_at"})

FAN_SEGMENTS = columns(
    fan_id=TEXT,
    segment=TEXT,
    plan_candidate=INT,
    games_purchased=BIGINT,
    games_attended=BIGINT,
    tickets_purchased=BIGINT,
    tickets_scanned=BIGINT,
    attendance_rate=DOUBLE,
    total_spend=MONEY,
    recency_days=INT,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    rfm_score=INT,
    messages_received=BIGINT,
    messages_opened=BIGINT,
    campaign_conversions=BIGINT,
    engagement_score=INT,
    bought_first_half=INT,
    bought_second_half=INT,
)


def _schema_without_loaded_at(feed: str) -> StructType:
    return StructType([field for field in RAW_SCHEMAS[feed] if field.name != LOADED_AT])


# Schemas of the tables that a load publishes.
PUBLISHED_SCHEMAS = {
    **{feed: _schema_without_loaded_at(feed) for feed in SEASON_FEEDS},
    "games": _schema_without_loaded_at("games").add("day_type", TEXT),
    "fan_segments": FAN_SEGMENTS,
}


def required_columns(feed: str) -> list[str]:
    """Return the columns that must be non-null after a feed is cleaned."""
    nullable_columns = OPTIONAL_COLUMNS | (
        {"campaign_id"} if feed == "ticket_sales" else set()
    )
    return [name for name in RAW_SCHEMAS[feed].names if name not in nullable_columns]
