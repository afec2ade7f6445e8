"""The command line builds the mart into a warehouse and runs single jobs."""

from __future__ import annotations

import pytest

from rxmart.__main__ import main
from rxmart.config import WAREHOUSE_CONF
from rxmart.operators.tables import TableStore


def test_build_and_run_from_the_command_line(spark, small_dir, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    previous = spark.conf.get(WAREHOUSE_CONF, None)
    try:
        main(["--warehouse", warehouse, "build", small_dir])
        assert "docs_daily" in capsys.readouterr().out
        assert TableStore(spark, warehouse).read_latest("snap_drug_top").count() > 0
        main(["--warehouse", warehouse, "--rows", "3", "run", "rank_by_volume", small_dir])
        assert "prescriber_id" in capsys.readouterr().out
        with pytest.raises(SystemExit):
            main(["run", "no_such_job", small_dir])
    finally:
        if previous is None:
            spark.conf.unset(WAREHOUSE_CONF)
        else:
            spark.conf.set(WAREHOUSE_CONF, previous)
