"""Multi-step pipelines that populate a warehouse and keep it up to date."""
