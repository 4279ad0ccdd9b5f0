"""DataFrame-in, DataFrame-out operators over observations."""
