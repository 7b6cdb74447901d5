import json
import random
import time
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from cardshelf.operators.records import extract_records
from cardshelf.sources.jdbc import jdbc_scan, row_count
from cardshelf.sources.storage import AlreadyRunningError, RunLock


class SimulatedInterruption(Exception):
    pass


def interrupt_at(target_stage):
    def on_stage(stage):
        if stage == target_stage:
            raise SimulatedInterruption

    return on_stage


def read_landed_records(directory):
    return [
        json.loads(line)
        for file in directory.glob("part-*")
        for line in file.read_text().splitlines()
    ]


def test_active_lock_renews_its_lease_and_abandoned_lock_expires(spark, tmp_path):
    lease = timedelta(seconds=1.5)
    (tmp_path / "abandoned").touch()
    with pytest.raises(AlreadyRunningError), RunLock(spark, str(tmp_path), lease):
        pass
    time.sleep(2)
    with RunLock(spark, str(tmp_path), lease):
        time.sleep(2)
        with pytest.raises(AlreadyRunningError), RunLock(spark, str(tmp_path), lease):
            pass
    assert [lock_file.name for lock_file in tmp_path.iterdir()] == ["abandoned"]
