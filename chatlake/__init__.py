"""chatlake: batch and streaming data jobs for a chat service's backend tables.

The package turns the per-request data work of a chat backend (account sign-up and
login, token checks, integrity constraints, schema migration, request logging) into
Spark jobs over whole tables and streams.

Layout:

* ``sources``   - typed table reads with schema checks, snapshot and append sinks.
* ``functions`` - column expressions: JavaScript-compatible trimming and lengths,
  account rules, password hashes, token checks, query redaction, UTC calendar math.
* ``operators`` - DataFrame-to-DataFrame transforms (validation, registration,
  audits, integrity checks, erasure, migration, log building, chat and traffic
  analytics).
* ``plans``     - named jobs that read a folder of tables, run operators and write
  their outputs.
* ``streaming`` - Structured Streaming forms of the registration import, the login
  and token audits, the log ETL and the traffic counters.
"""

__version__ = "0.1.0"
