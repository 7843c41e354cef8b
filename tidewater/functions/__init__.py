"""Column-level helpers: every function returns a Column expression evaluated inside
whole-stage codegen (no Python in the hot path)."""
