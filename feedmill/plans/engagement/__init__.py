"""The viewer engagement feed: loads, repairs, running totals and audience reports."""
