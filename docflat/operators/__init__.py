"""DataFrame-to-DataFrame operators: versions, tables, checks and analytics."""
