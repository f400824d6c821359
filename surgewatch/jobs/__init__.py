"""End-to-end jobs: profile-driven detection, backfills, daily runs and repairs."""
