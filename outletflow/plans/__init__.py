"""The jobs: reports over the raw tables, the dashboard's summaries and
drill-down slices, data-quality checks and reconciliations."""
