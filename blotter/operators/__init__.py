"""DataFrame -> DataFrame operators of the incident analysis."""
