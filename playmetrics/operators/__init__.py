"""DataFrame operators: file checks, enrichment, KPIs, reports and serving."""
