"""DataFrame-to-DataFrame operators: lazy plans that never write."""
