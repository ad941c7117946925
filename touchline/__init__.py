"""touchline: football statistics as Spark jobs.

Stored crawl pages and scraper feeds become validated feeds, a keyed
warehouse of countries, leagues, teams and players, and statistical
profiles, tests and models, all expressed as DataFrame plans.

Layout:

* ``sources``   - declared-schema readers and writers (tables, feeds, warehouse, state)
* ``functions`` - column expressions for cleaning text, numbers, money and dates
* ``operators`` - reusable DataFrame -> DataFrame operators
* ``plans``     - the jobs, one function ``(spark, root) -> DataFrame`` per query
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
