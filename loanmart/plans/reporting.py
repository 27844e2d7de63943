"""The monthly reporting job, which builds all portfolio reports from the silver store."""

import logging
from collections.abc import Sequence
from datetime import date

from loanmart.models import markov
from loanmart.operators import (
    borrowers,
    curves,
    history,
    label_checks,
    portfolio,
    quality,
)
from loanmart.operators.panel import to_panel
from loanmart.sources.scratch import materialize
from loanmart.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def publish_reports(
    store: SnapshotStore, months: Sequence[date], root: str
) -> list[str]:
    """Write each report as a Parquet table under `root` and return the report names.

    Building the panel is the most expensive step of most reports, so it is materialized once.
    """
    silver = store.read(months)
    last_month = max(months)
    panel = materialize(to_panel(silver), "panel")
    reports = {
        "bad_rate_curve": curves.bad_rate_curve(silver),
        "vintage_curves": curves.vintage_curves(silver),
        "bad_rate_by_segment": curves.bad_rate_by_segment(silver),
        "default_survival": curves.default_survival(silver),
        "label_rate_by_month": label_checks.label_rate_by_month(silver, months),
        "missing_snapshots": quality.missing_snapshots(panel),
        "ledger_reconciliation": quality.reconciliation_breaks(panel),
        "loan_summary": history.loan_summary(panel),
        "delinquency_spells": history.delinquency_spells(panel, last_month),
        "portfolio_aging": portfolio.portfolio_aging(panel),
        "portfolio_movement": portfolio.portfolio_movement(panel, months),
        "roll_rates": portfolio.roll_rates(panel, last_month),
        "collection_efficiency": portfolio.collection_efficiency(panel),
        "recovery_after_default": portfolio.recovery_after_default(panel, last_month),
        "customer_exposure": borrowers.customer_exposure(panel),
        "top_overdue_customers": borrowers.top_overdue_customers(panel),
        "exposure_concentration": borrowers.exposure_concentration(panel),
        "arrears_projection": markov.arrears_projection(panel, last_month),
    }
    for name, report in reports.items():
        report.write.parquet(f"{root}/{name}", "overwrite")
        log.info("wrote %s/%s", root, name)
    return list(reports)
