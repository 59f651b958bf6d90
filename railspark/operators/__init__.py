"""Reusable DataFrame operators: size-checked broadcast, salted joins for hot
keys, route stop lookup, fresh id assignment, interval-overlap joins and the
per-payer budget fold."""
