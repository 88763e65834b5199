"""Read the registry, publish tables and materialize intermediate results."""
