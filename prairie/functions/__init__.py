"""Column-level building blocks: lookups, field splitting, rules, classifiers."""
