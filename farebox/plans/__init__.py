"""Jobs over the ticketing tables.

Every job takes either a ``Tables`` object or ``(spark, data_folder)`` and
returns a lazy DataFrame; nothing runs until the caller acts on the result.
"""
