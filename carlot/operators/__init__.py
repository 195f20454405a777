"""DataFrame-to-DataFrame building blocks: ingest rule, fact joins, rankings, components, generators."""
