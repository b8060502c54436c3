"""Receivables-factoring reports on Spark.

Operations (``fato_operacoes``) are joined to the client-to-manager dimension,
cleaned and filtered, then summarised into the commissioning report, its
export, rankings and a family of data-quality and portfolio views.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so one lazy plan runs unchanged on a laptop or a cluster.
"""

from recebiveis.session import build_session, work_root

__all__ = ["build_session", "work_root"]
