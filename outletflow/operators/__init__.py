"""Relational building blocks shared by the reports: bounded broadcasts,
outlet and catalog joins, per-outlet pre-aggregation, connected components and
distinct-count sketches."""
