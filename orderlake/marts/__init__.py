"""Pre-aggregated gold tables for the outreach, buying and product teams."""
