"""DataFrame-to-DataFrame operators: fetch selection, the fact, roll-ups,
dimensions, reports, data-quality checks and the backfill grid."""
