"""Data quality reports and duplicate detection for the input files of all three feeds."""
