"""Audits of output files and notifications from previous runs: missing messages, gaps and file sizes."""
