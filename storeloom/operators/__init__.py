"""DataFrame operators: cleaning, star schema, marts, reports, KPIs and audits."""
