"""DataFrame-to-DataFrame operators: metrics, retention, experiments, tests, models."""
