"""Multi-step pipelines that write their results to a table store."""
