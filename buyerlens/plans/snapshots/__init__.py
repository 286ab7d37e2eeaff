"""Jobs that build, store, validate and load the daily profile snapshots."""
