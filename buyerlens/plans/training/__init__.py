"""Jobs that train, save and compare models."""
