"""Job plans: settings handling, bounded consumer runs and ready-to-run jobs."""
