"""DataFrame -> DataFrame operators.  Stateless ones work unchanged on streams."""
