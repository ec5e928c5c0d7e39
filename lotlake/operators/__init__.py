"""Generic distributed operators not built into Spark, independent of carpark business logic."""
