"""The submitted programs, called with their arguments."""

from __future__ import annotations

import os

import pytest
from tidewater.jobs import events_to_parquet, events_to_table


def test_missing_argument_writes_nothing(spark, tmp_path):
    with pytest.raises(SystemExit):
        events_to_parquet.main(["--destination_files_pattern", str(tmp_path / "curated")])
    with pytest.raises(SystemExit):
        events_to_table.main([])
    assert not os.listdir(tmp_path)
