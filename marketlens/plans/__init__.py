"""Multi-step jobs: silver build, gold publish, full and incremental refresh."""
