"""The command line runs a job and enforces its checks."""

from __future__ import annotations

import pytest

from tripmart.__main__ import main
from tripmart.operators.raw_checks import GateFailed


def test_gate_command_raises_for_failed_months(spark, sf_small):
    with pytest.raises(GateFailed) as err:
        main(["gate", "--tables", sf_small, "--first", "2024-11", "--last", "2024-12"])
    assert set(err.value.failures) == {(2024, 11), (2024, 12)}


def test_refresh_command_reports_every_month(spark, sf_small, scratch, capsys):
    main(["refresh", "--tables", sf_small, "--root", scratch, "--first", "2024-01", "--last", "2024-02", "--min-rows", "1"])
    out = capsys.readouterr().out
    assert "2024|1 " in out and "2024|2 " in out
