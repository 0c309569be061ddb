"""Sales-specific jobs: typing, warehouse modelling, marts, reports and audits."""
