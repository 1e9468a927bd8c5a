"""Column expressions shared by the jobs: text cleaning, exact arithmetic, rules and measures."""
