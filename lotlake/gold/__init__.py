"""Gold layer: analytics for motorists and planners, derived from silver data."""
