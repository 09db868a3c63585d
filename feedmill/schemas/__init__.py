"""Schema definitions: the field model, Avro conversion and the built-in feed schemas."""

from feedmill.schemas.avro import from_avro, read_avro_schema, to_avro
from feedmill.schemas.model import NO_DEFAULT, Field, Schema, Span, record

__all__ = [
    "NO_DEFAULT",
    "Field",
    "Schema",
    "Span",
    "from_avro",
    "read_avro_schema",
    "record",
    "to_avro",
]
