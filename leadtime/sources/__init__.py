"""Sources and sinks: stored tables, history snapshots, the feed, CSV exports and report writers."""
