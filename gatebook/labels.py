"""Categorical values in the feeds and results that business rules depend on."""

# Membership statuses. MEMBER is also the name of the members' segment.
MEMBER = "Season Ticket Member"
NON_MEMBER = "Non-Member"

# The other fan segments.
PROSPECT = "Prospect"
AT_RISK = "At-Risk Fan"
HIGH_VALUE = "High-Value Fan"
REPEAT = "Repeat Attendee"
FIRST_TIME = "First-Time Buyer"
LAPSED = "Lapsed One-Time Buyer"

# Ticket types.
SEASON_TICKET = "Season Ticket"
SINGLE_GAME = "Single Game"
GROUP = "Group"

# The standard game type; any other value is a theme night.
REGULAR_SEASON = "Regular Season"

# Opponent tiers, from highest to lowest demand.
TIERS = ("Marquee", "Standard", "Value")

# Days of the week. For ticket demand the weekend starts on Friday.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND_DAYS = ("Friday", "Saturday", "Sunday")
WEEKDAY = "Weekday"
WEEKEND = "Weekend"

# Campaign channels that a club runs itself, as opposed to paid media.
OWNED_CHANNELS = ("Email", "SMS", "Push")
