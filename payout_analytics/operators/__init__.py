"""DataFrame operators: cleaning, populations, rollups, reports, trends and views."""
