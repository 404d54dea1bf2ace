"""Output writers, restart-safe tables and the shared checkpoint folder."""
