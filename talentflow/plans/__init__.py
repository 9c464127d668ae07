"""Plans: jobs that read sources, apply operators and write lake tables."""
