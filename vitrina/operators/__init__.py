"""DataFrame operators: the fold, skew-safe ordered windows, rules, graphs, sampling."""
