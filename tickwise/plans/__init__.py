"""Jobs: each reads the tables under a root folder and returns the result DataFrame.

Every job takes ``(spark, root, ...)``, where ``root`` holds one
``<table>.parquet`` per input table, and builds one declarative plan. Jobs that
write (topics, tables) also take an output folder and otherwise use a fresh folder
under the session's shared checkpoint folder.
"""
