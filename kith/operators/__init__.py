"""DataFrame operators: friend recommendation, word counts and run-log analysis."""
