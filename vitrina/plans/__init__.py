"""Jobs over the crawl tables. Every job takes (spark, tables) where ``tables`` is the folder
holding the tables as ``<name>.parquet``, and returns a DataFrame."""
