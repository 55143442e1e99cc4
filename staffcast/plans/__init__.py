"""The jobs of the hiring study. Each takes a session and the folder of the input tables.

Beside a job lies, where SQL can state its result, a DuckDB query of the same name. It is an
independent definition of the result, and the tests hold the job to it.
"""
