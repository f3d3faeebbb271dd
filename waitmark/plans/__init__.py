"""End-to-end jobs that chain loading, analysis and publishing, and write their results."""
