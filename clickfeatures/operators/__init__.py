"""DataFrame -> DataFrame operators at event, visit and purchase grain."""
