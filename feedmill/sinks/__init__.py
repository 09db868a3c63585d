"""Writers for datasets, named outputs, text objects and topics."""
