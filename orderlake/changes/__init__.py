"""Change data capture (CDC) jobs that apply feeds of inserts, updates and deletes to warehouse tables."""
