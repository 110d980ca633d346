"""Jobs over a folder of tables: each reads what it needs, runs operators and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults are those of the standard daily run (see ``defaults``).
"""
