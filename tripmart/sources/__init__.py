"""Reading and writing: raw trip scans, lookups, curated tables, sinks, landing and catalog."""
