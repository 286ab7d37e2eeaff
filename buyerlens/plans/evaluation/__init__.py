"""Jobs that evaluate predictions from past training runs and production models."""
