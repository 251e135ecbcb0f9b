"""Pure row-level and aggregate column expressions, evaluated natively by Spark."""
