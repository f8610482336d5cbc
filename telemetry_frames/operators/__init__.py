"""DataFrame operators: readings, quantiles, export, decorators, JMX, families, collectors, identity, snapshots."""
