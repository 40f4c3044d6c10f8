"""The warehouse layers: dimensions, facts, summaries and reports."""
