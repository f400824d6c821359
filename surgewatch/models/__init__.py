"""Models that predict breach escalation and forecast event volume per rule."""
