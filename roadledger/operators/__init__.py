"""DataFrame -> DataFrame building blocks of the incident pipeline."""
