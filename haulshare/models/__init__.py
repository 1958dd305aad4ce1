"""Statistical models of the fleet, fitted on aggregates computed in Spark."""
