"""Schema for the viewer engagement feed."""

from feedmill.schemas.model import Field, record

# Output schema. Timestamp_unix is derived from Timestamp; all other fields come from the feed.
ENGAGEMENT = record(
    "FanEngagement",
    Field("FanID", "string"),
    Field("RaceID", "string"),
    Field("Timestamp", "string"),
    Field("Timestamp_unix", "timestamp", scale=3),
    Field("ViewerLocationCountry", "string"),
    Field("DeviceType", "string"),
    Field("EngagementMetric_secondswatched", "int"),
    Field("PredictionClicked", "boolean"),
    Field("MerchandisingClicked", "boolean"),
)
