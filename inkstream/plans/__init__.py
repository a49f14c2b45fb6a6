"""Predefined queries. Each takes a session and a folder of tables (see ``sources.tables``) and returns a DataFrame.

They demonstrate the operators and jobs with typical settings. Anything a query writes goes to a
scratch folder that exists for the lifetime of the application; call the job directly to keep its output.
Where a result can be expressed in SQL, the matching ``_sql`` module has the equivalent DuckDB statement.
"""
