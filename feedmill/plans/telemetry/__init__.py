"""Farm vehicle telemetry: vehicle/implement split, exports, maintenance, quality checks and fleet reports."""
