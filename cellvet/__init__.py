"""cellvet: format-rule audits of wide-column cell exports, written as Spark DataFrame plans.

A *campaign* names one table and lists whole-value regular-expression checks per field,
optionally restricted by equality conditions on other fields of the same row. cellvet turns
the campaign into boolean Columns, evaluates them over the table's current values and
returns verdicts, failure counts, failing keys and a short repeatable report, and saves each
run's results with Spark's own writers. Everything runs as DataFrame plans: Python only
builds the plan, rows stay in the JVM.
"""

__version__ = "0.1.0"
