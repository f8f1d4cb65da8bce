"""Multi-step plans: ordered histories and whole collector / producer jobs."""
