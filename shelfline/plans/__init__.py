"""Query plans: each function takes ``(spark, root)``, where ``root`` is the
folder holding the raw tables, and returns the result DataFrame of one
lakehouse table or report, built lazily so Catalyst plans it whole."""
