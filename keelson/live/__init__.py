"""Stream jobs: running aggregates, leaderboards, numbering and record filters."""
