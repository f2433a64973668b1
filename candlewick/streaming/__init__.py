"""Long-running jobs on Structured Streaming; each start_* returns a StreamingQuery."""
