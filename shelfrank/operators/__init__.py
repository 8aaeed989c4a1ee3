"""DataFrame-to-DataFrame building blocks of the candidate-selection jobs."""
