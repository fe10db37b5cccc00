"""DataFrame -> DataFrame operators over change logs, states and metrics."""
