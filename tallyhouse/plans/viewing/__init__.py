"""Film viewing analytics: per-user viewing history and streaks of consecutive active days."""
