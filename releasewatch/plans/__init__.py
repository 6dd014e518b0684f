"""Jobs of the form ``job(spark, root) -> DataFrame`` that read the tables below ``root``."""
