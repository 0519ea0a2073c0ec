"""Models that predict points from salary within a slate, and from engineered features across seasons."""
