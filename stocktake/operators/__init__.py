"""DataFrame -> DataFrame steps. Column names are parameters with project defaults."""
