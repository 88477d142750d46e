"""Fan, ticketing, campaign and sponsorship analytics for live events, on Apache Spark."""
