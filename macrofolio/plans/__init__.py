"""Multi-step pipelines that persist their results: import, build, publish, merge and refresh."""
