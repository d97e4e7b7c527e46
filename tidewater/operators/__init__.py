"""DataFrame operators: top-k, skew-aware joins, graphs, components, set similarity."""
