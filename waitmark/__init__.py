"""Hospital wait-time and finance analytics on Spark."""
