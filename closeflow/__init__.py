"""closeflow: bulk account closure, migration, audit and reconciliation as Spark DataFrame jobs.

Rows that share an account number form a family of main (type 1) and sub (type 2)
accounts. The library decides which requested families may close under several rule
sets (policies), previews and applies the changes all-or-nothing per family or per run,
and produces before-and-after audits, reconciliations and data checks.
"""

from closeflow.context import RunContext

__all__ = ["RunContext"]
