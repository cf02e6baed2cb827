"""Jobs that maintain, explain and evaluate the served recommendation lists."""
