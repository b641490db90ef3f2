"""Column-level helpers: lenient casts, calendar fields, distributions."""
