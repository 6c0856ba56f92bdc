"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os

from termdesk.__main__ import job_names, main


def test_cli_writes_result(spark, data_root, tmp_path):
    assert "sla_compliance_before" in job_names() and "load_bank" in job_names()
    out = str(tmp_path / "result")
    main(["tickets_per_bank", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
