"""Multi-step jobs that keep the landing datasets and the warehouse up to date."""
