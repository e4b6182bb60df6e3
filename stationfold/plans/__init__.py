"""Plans: queries and jobs assembled over a folder of stored tables."""
