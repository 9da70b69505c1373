"""DataFrame-to-DataFrame operators: ingestion, routing, windows, joins, running state, signals, reports, exports."""
