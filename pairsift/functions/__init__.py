"""Column expressions for tokenisation, feature-line parsing and scoring."""
