"""Schema-agnostic DataFrame operators with no maintenance domain logic."""
