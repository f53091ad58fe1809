"""The jobs: models, the stores, serving queries, reports, ingest and more."""
