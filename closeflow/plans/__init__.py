"""End-to-end jobs: entry points over the table folder, and publishing of runs."""
