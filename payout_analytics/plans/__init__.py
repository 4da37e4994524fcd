"""Multi-output jobs: the snapshot refresh, the batch report, income exports and quarantine."""
