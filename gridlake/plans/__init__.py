"""End-to-end jobs: consolidation, publishing, catalog, export and analytics."""
