"""DataFrame operators for trip preparation, statistics and reports."""
