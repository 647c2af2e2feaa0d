"""DataFrame operators of the audit, one module per stage."""
