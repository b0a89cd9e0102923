"""DataFrame operators: preparation, metrics, scoring, training, registry."""
