"""DataFrame operators of the corridor study, grouped by stage."""
