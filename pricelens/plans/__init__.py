"""End-to-end jobs over the listing tables.

Every public job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
dataset per table (``market_listings``, ``search_listings``, ``api_responses``,
``bronze_listings``, ``title_rules``), and returns a DataFrame.
"""
