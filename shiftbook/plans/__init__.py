"""Plans: the operators composed into the engine's jobs and queries."""
