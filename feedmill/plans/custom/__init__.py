"""Load custom CSV and JSON data with a user-supplied Avro schema."""
