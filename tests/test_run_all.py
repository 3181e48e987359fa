"""Running every report at once writes what each report returns on its own."""

from __future__ import annotations

import tempfile

from farebox.plans.run_all import REPORTS, run_all_reports
from farebox.sources.store import runs
from farebox.sources.tables import Tables


def test_run_all_writes_every_report_with_its_own_row_count(spark, sf_small):
    out = tempfile.mkdtemp(prefix="farebox-runall-")
    t = Tables(spark, sf_small)
    written = {r.report_name: r.rows_written for r in run_all_reports(t, out_dir=out).collect()}
    assert written == {name: report(t).count() for name, report in REPORTS.items()}
    assert len(runs(spark, out, "reports/_manifest")) == 1
    run_all_reports(t, out_dir=out)
    assert len(runs(spark, out, "reports/trips_in_occupancy_band")) == 2
