"""Jobs that encode, profile and monitor user features."""
