"""DataFrame-to-DataFrame operators on readings, features, runs and images."""
