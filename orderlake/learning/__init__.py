"""Train, persist and score models on orders and run metrics with Spark."""
