"""Statistical models of wait times, compliance and spending."""
