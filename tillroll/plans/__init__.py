"""End-to-end jobs: marts, lookups, visit mutations, increments, config log, generator."""
