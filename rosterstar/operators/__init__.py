"""DataFrame-to-DataFrame operators: schema binding, star joins, data-quality checks."""
