"""DataFrame-to-DataFrame operators, each keyed by series-identifier columns."""
