"""shopflow: an e-commerce data warehouse built as Spark DataFrame jobs.

Raw inputs are a message-bus copy of the shop database's change feed, the
app's behaviour log and daily tab-separated table dumps. The package turns
them into dimensions, fact tables, 1-day / n-day / to-date summaries,
business reports and 10-second streaming window metrics.

Layout:
    functions/  column expressions shared by every job (time, JSON text, tokens)
    sources/    typed readers of the raw inputs, landing and storage writers
    operators/  reusable relational building blocks (compaction, history merge,
                first-of-day flags, revision deltas, tumbling windows)
    plans/      the warehouse layers: dimensions, facts, summaries, reports
    streaming/  Structured Streaming forms of the real-time jobs
    jobs.py     one function per published table, taking (spark, tables_dir)
"""

__all__ = ["settings"]
