"""Parse raw deliveries into typed records and select which deliveries to use."""
