"""Plans: the lake layout, the jobs that read landed data, and the daily refresh."""
