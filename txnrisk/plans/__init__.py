"""Jobs and reports over a folder of raw feeds: each entry point takes
``(spark, folder)``, reads the feeds with declared schemas and composes
operators into one plan."""
