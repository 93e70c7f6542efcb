"""Schema-agnostic DataFrame operators: statistics, quantiles, bins, audits, splits, dedupe, profiles."""
