"""Plans that compose operators into a season's tables and define their dependencies."""
