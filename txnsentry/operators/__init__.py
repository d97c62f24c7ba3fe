"""DataFrame-to-DataFrame operators: validation, baselines, rules and analytics."""
