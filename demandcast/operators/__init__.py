"""DataFrame -> DataFrame building blocks of the demand workload."""
