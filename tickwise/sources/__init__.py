"""Sources and sinks: topic messages, exchange frames, candle pages, stored tables.

A Kafka topic and a Parquet folder of the same ``key``/``value`` envelope are
interchangeable: readers take any DataFrame with the envelope columns, and
writers take a format argument (``parquet`` by default, ``kafka`` in production).
"""
