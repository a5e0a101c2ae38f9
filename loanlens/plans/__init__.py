"""Every derived table of one extract, the whole jobs, and ready-to-run queries with their reference SQL."""
