"""DataFrame operators: ingestion, filters, aggregates, rankings, reports and analyses."""
