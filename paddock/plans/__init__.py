"""Jobs of ``(spark, data_dir)`` that wire sources and operators into whole-table plans."""
