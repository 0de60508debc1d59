"""The bronze, silver and gold datasets, as lazy logical plans."""
