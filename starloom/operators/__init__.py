"""DataFrame -> DataFrame operators of the load: typing, cleaning,
dimension preparation, foreign-key validation and repair, audits."""
