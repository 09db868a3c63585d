"""Schema for the earthquake CSV feed."""

from feedmill.schemas.model import Field, record

# The eight columns of an earthquake file and their types in the Avro output.
QUAKE = record(
    "Earthquake",
    Field("UTC_Date", "timestamp", scale=3),
    Field("Profundity", "string"),
    Field("Magnitude", "string"),
    Field("Date", "date"),
    Field("Hour", "time"),
    Field("Location", "string"),
    Field("Latitude", "decimal", precision=5, scale=3),
    Field("Longitude", "decimal", precision=6, scale=3),
)
