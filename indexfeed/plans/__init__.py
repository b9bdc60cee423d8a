"""The batch jobs: ingest, refine, publish, and the workflows that chain them."""
