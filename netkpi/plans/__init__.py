"""End-to-end jobs: the weekly report and the jobs that store, refresh and serve it."""
