"""Writers: typed tables, the published CSV report, and the persistent report table."""
