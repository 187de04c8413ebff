"""The game jobs: Silver, Gold, refresh runs, analytics, checks, profiles, telemetry,
models and incremental maintenance."""
