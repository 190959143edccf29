"""Sources and sinks: input tables, CSV files, published results and scratch space."""
