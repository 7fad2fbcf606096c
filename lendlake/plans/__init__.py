"""Jobs: one function per model, report or check, taking ``(spark, root)``."""
