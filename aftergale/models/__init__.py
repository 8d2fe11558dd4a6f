"""Statistical models of mortality and exposure, fitted on distributed data."""
