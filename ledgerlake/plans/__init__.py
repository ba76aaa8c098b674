"""End-to-end jobs: the daily refresh and one runnable job per published result."""
