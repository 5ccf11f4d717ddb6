"""Reference SQL (DuckDB) for checking the queries; see chatlens.plans.oracle."""
